"""Main text extraction from web pages using boosted trees over DOM nodes. `extraction` is the entry point."""
