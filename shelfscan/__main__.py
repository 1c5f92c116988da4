"""Entry point for `python -m shelfscan`."""

from shelfscan.cli import main

if __name__ == "__main__":
    main()
