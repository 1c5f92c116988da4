"""Keyed, format-preserving permutations as column expressions."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat_ws,
    get,
    instr,
    length,
    lit,
    pmod,
    sha2,
    split,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from shelfscan.llm.expressions import let

_STEPS = 10

# Characters map within their own alphabet. Upper and lower case are aligned, so case changes carry over to the output.
_ACCENTED = "àáâãäåæçèéêëìíîïñòóôõöøùúûüý"
DIGITS = (string.digits,)
HEX = (string.digits, "abcdef", "ABCDEF")
ALPHANUMERIC = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    _ACCENTED,
    _ACCENTED.upper(),
)


@dataclass(frozen=True)
class Feistel:
    """An alternating Feistel network over mixed-radix digits (Black and Rogaway, 2002), based on SHA-256.

    The two halves are the digits at even and odd positions. Each round adds a keyed hash of one half to the other,
    and the inverse subtracts it. The `tweak` selects a separate permutation for each kind of value.
    """

    key: str
    tweak: str
    inverse: bool = False

    def digits(self, digits: Column, radices: Column) -> Column:
        """Permute an array of digits, each less than its radix. Positions with radix 1 stay 0."""
        rounds, sign = (range(_STEPS)[::-1], -1) if self.inverse else (range(_STEPS), 1)

        def run_rounds(moduli: Column) -> Column:
            def apply_round(state: Column, round_idx: Column) -> Column:
                fixed_half = F.filter(state, lambda _, i: (i + round_idx) % 2 == 0)
                parts = [
                    lit(self.key),
                    lit(self.tweak),
                    round_idx,
                    moduli.cast("string"),
                    fixed_half.cast("string"),
                ]

                def shift_digit(seed: Column, digit: Column, i: Column) -> Column:
                    shift = pmod(xxhash64(seed, i), moduli[i]).cast("int")
                    return pmod(digit + sign * shift * ((i + round_idx) % 2), moduli[i])

                digest = sha2(concat_ws("|", *parts), 256)
                return let(
                    digest,
                    lambda seed: transform(
                        state, lambda digit, i: shift_digit(seed, digit, i)
                    ),
                )

            return aggregate(lit(list(rounds)), digits.cast("array<int>"), apply_round)

        return let(radices, run_rounds)

    def text(self, text: Column, alphabets: tuple[str, ...]) -> Column:
        """Permute the characters that belong to one of the `alphabets`, leaving all others unchanged."""
        alphabet_array = lit(list(alphabets))

        def find_alphabet(char: Column) -> Column:
            return coalesce(
                get(
                    F.filter(alphabet_array, lambda alphabet: alphabet.contains(char)),
                    0,
                ),
                char,
            )

        def permute(chars: Column, charsets: Column) -> Column:
            digits = zip_with(
                charsets, chars, lambda alphabet, char: instr(alphabet, char) - 1
            )
            digits = self.digits(
                digits, transform(charsets, lambda alphabet: length(alphabet))
            )
            return array_join(
                zip_with(
                    charsets, digits, lambda alphabet, i: substring(alphabet, i + 1, 1)
                ),
                "",
            )

        return let(
            split(text, ""),
            lambda chars: let(
                transform(chars, find_alphabet),
                lambda charsets: permute(chars, charsets),
            ),
        )
