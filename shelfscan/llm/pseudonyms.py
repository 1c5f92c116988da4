"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

A value is replaced only if it passes its format's validation, and its pseudonym is valid too. Each format uses a keyed
permutation, so equal values stay equal across documents and distinct values stay distinct, without a lookup table.
No shuffle is required.
"""

from __future__ import annotations

import hashlib
import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    call_function,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    flatten,
    floor,
    format_string,
    get,
    inline,
    left,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    try_to_date,
    when,
    zip_with,
)

from shelfscan.llm.expressions import indexes, let
from shelfscan.llm.feistel import ALPHANUMERIC, DIGITS, HEX, Feistel
from shelfscan.llm.tables import unwrap_rows, wrap_rows

# The years 1900 to 2099 span 17 * 4297 days, so a day offset is a two-digit mixed-radix number.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_YEAR = r"(?:19|20)\d\d"

# Documented API key prefixes of cloud, code hosting, payment and chat services.
_CLOUD_PREFIXES = ("AKIA", "ASIA")
_TOKEN_PREFIX = "(?:gh[pousr]_|[sr]k_(?:live|test)_|xox[abprs]-|AIza)"
# Cloud access key ids are Base32-encoded, which uses only six of the ten digits.
_BASE_32 = (string.ascii_uppercase, "234567", "0189")

# One- and two-digit country calling codes are listed explicitly. All others have three digits.
_CALLING_CODE = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)

# A match must not be part of a longer word or dotted number. The only exception is a time directly after a date.
_STARTS = r"(?<![A-Za-z0-9_])(?<!\d\.)"
_ENDS = r"(?:(?![A-Za-z0-9_]|\.\d)|(?<=-\d\d-\d\d)(?=T\d))"
_PIECE_START = f"(?=[!-~]){_STARTS}"

_EMAIL_LOCAL_CHAR = r"[\p{L}\d._%+-]"
_PASSWORD_DELIMITERS = r"""\h\v"'&;,<>"""


@dataclass(frozen=True)
class PiiFormat:
    """A PII type: a regex without capturing groups, and a `pseudonym` function that returns null for invalid values.

    `clues` is a prefilter: every value contains one of these substrings. Texts with no clue of any format are skipped.

    Set `checked` for formats whose matches are short, start with an ASCII character, and often fail validation. They
    are matched at every word start, so an invalid match cannot hide an overlapping valid one. `value_in` extracts the
    prefix of a match that is the actual value, for patterns that cannot determine where it ends.
    """

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Feistel], Column]
    clues: tuple[str, ...] = ("",)
    checked: bool = False
    value_in: Callable[[Column], Column] | None = None


def _keep_characters(char_class: str, value: Column) -> Column:
    return regexp_replace(value, f"[^{char_class}]", "")


def _restore_layout(char_class: str, value: Column, new: Column) -> Column:
    """Replace the characters of `value` that match `char_class` with those of `new`, preserving separators."""
    pieces = zip_with(
        split(value, f"[{char_class}]"),
        split(new, ""),
        lambda sep, ch: concat_ws("", sep, ch),
    )
    return array_join(pieces, "")


def _append_luhn_digit(body: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(body), ""), luhn_term), lit(0), lambda acc, x: acc + x
    )
    return concat(body, pmod(-total, lit(10)).cast("string"))


def _pseudonymize_card(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize a card number, preserving the first digit, which identifies the card network."""

    def encrypt_number(number: Column) -> Column:
        body = left(number, length(number) - 1)
        new_body = concat(left(body, lit(1)), cipher.text(substr(body, lit(2)), DIGITS))
        return when(
            _append_luhn_digit(body) == number,
            _restore_layout("0-9", value, let(new_body, _append_luhn_digit)),
        )

    return let(_keep_characters("0-9", value), encrypt_number)


def _build_iban(country: Column, account: Column) -> Column:
    def update_remainder(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, format_string("%02d", 98 - remainder), account)


def _longest_valid_iban(match: Column) -> Column:
    """Return the longest valid IBAN prefix, or null. A trailing currency or year can look like another IBAN group."""

    def is_valid(iban: Column) -> Column:
        return (length(iban) >= 15) & (
            _build_iban(left(iban, lit(2)), substr(iban, lit(5))) == iban
        )

    group_counts = sequence(regexp_count(match, lit(" ")) + 1, lit(1))
    prefixes = transform(
        group_counts,
        lambda count: call_function("substring_index", match, lit(" "), count),
    )
    return get(
        F.filter(
            prefixes, lambda prefix: let(_keep_characters("0-9A-Z", prefix), is_valid)
        ),
        0,
    )


def _pseudonymize_iban(value: Column, cipher: Feistel) -> Column:
    account = cipher.text(
        substr(_keep_characters("0-9A-Z", value), lit(5)), ALPHANUMERIC
    )
    return _restore_layout(
        "0-9A-Z", value, let(account, partial(_build_iban, left(value, lit(2))))
    )


def _pseudonymize_phone(value: Column, cipher: Feistel) -> Column:
    """Permute only the national digits, so a number maps consistently in any layout, with or without a calling code."""

    def encrypt_number(number: Column) -> Column:
        code, national = (
            regexp_extract(number, f"^({_CALLING_CODE}|)(.*)", group)
            for group in (1, 2)
        )
        return _restore_layout(
            "+0-9", value, concat(code, cipher.text(national, DIGITS))
        )

    return let(_keep_characters("+0-9", value), encrypt_number)


def _pseudonymize_ssn(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize a valid SSN: the area is 1 to 899 excluding 666, and no part is 0."""
    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(new: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            new[0] + 1 + (new[0] >= 665).cast("int"),
            new[1] + 1,
            new[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, let(cipher.digits(digits, lit([898, 99, 9999])), format_ssn))


def _pseudonymize_ip_address(value: Column, cipher: Feistel) -> Column:
    octets = split(value, r"\.").cast("array<int>")
    new_octets = cipher.digits(octets, lit([256] * 4)).cast("array<string>")
    return when(array_max(octets) < 256, array_join(new_octets, "."))


def _pseudonymize_date(value: Column, cipher: Feistel) -> Column:
    """Permute the day offset, so a date maps consistently across layouts. Ambiguous slash dates parse month-first."""
    layouts = {
        r"^\d{4}-": "yyyy-MM-dd",
        r"^\d{4}/": "yyyy/MM/dd",
        r"^\d\d\.\d\d\.": "dd.MM.yyyy",
        r"^\d\d?\.": "d.M.yyyy",
        r"^(0\d|1[012])/\d\d/": "MM/dd/yyyy",
        r"^\d\d/\d\d/": "dd/MM/yyyy",
        r"^(0?\d|1[012])/": "M/d/yyyy",
        r"^\d\d/": "d/M/yyyy",
        r"^\d\d? ": "d MMMM yyyy",
        r"^[A-Z]": "MMMM d, yyyy",
    }
    first_day = lit(_FIRST_DAY.isoformat()).cast("date")
    low_radix = _DAY_RADICES[1]

    def apply_layout(convert: Callable[[str], Column]) -> Column:
        return coalesce(
            *(
                when(value.rlike(pattern), convert(layout))
                for pattern, layout in layouts.items()
            )
        )

    def format_date(new: Column) -> Column:
        return apply_layout(
            lambda layout: date_format(
                date_add(first_day, new[0] * low_radix + new[1]), layout
            )
        )

    def encrypt_offset(offset: Column) -> Column:
        digits = cipher.digits(
            array(floor(offset / low_radix), offset % low_radix),
            lit(list(_DAY_RADICES)),
        )
        return when(offset.isNotNull(), let(digits, format_date))

    return let(
        datediff(apply_layout(lambda layout: try_to_date(value, layout)), first_day),
        encrypt_offset,
    )


def _make_group_pseudonymizer(
    pattern: str, alphabets: tuple[str, ...]
) -> Callable[[Column, Feistel], Column]:
    """Return a function that permutes only the second of the three capturing groups in `pattern`."""

    def pseudonymize_group(value: Column, cipher: Feistel) -> Column:
        prefix, middle, suffix = (
            regexp_extract(value, f"^{pattern}$", group) for group in (1, 2, 3)
        )
        return concat(prefix, cipher.text(middle, alphabets), suffix)

    return pseudonymize_group


def _assignment_prefix_pattern(suffixes: str) -> str:
    """Build a regex for the start of an assignment to a name ending in one of `suffixes`, e.g. `db_password = `."""
    return rf"""\w++(?<=(?i:{suffixes}))["']? ?[=:] ?"""


_numeric_format = partial(PiiFormat, clues=tuple(string.digits), checked=True)

# If two patterns match at the same position, the earlier one takes precedence. Only the format itself limits length.
PII_FORMATS = (
    PiiFormat(
        "email",
        rf"(?:(?<!{_EMAIL_LOCAL_CHAR})|(?<=\G.)){_EMAIL_LOCAL_CHAR}++@[\p{{L}}\d-][\p{{L}}\d.-]*\.[A-Za-z]{{2,}}+",
        _make_group_pseudonymizer(r"()(.*)(\.[A-Za-z]+)", ALPHANUMERIC),
        clues=("@",),
    ),
    _numeric_format(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
        _pseudonymize_iban,
        value_in=_longest_valid_iban,
    ),
    _numeric_format(
        "card",
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _pseudonymize_card,
    ),
    _numeric_format("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    _numeric_format(
        "ip", r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})", _pseudonymize_ip_address
    ),
    _numeric_format(
        "date",
        rf"{_YEAR}(?:-\d\d-|/\d\d/)\d\d|\d\d?(?:\.\d\d?\.|/\d\d?/){_YEAR}|(?:\d\d? {_MONTH}|{_MONTH} \d\d?,) {_YEAR}",
        _pseudonymize_date,
    ),
    _numeric_format(
        "phone",
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1(?:[ ().-]{0,2}\d){10}|\+[1-9](?:[ ().-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
    PiiFormat(
        "secret",
        _assignment_prefix_pattern("token|secret|api_?key")
        + r"""["']?[\da-fA-F]{32,}+""",
        _make_group_pseudonymizer(r"""([^=:]+[=:] ?["']?)(.*)()""", HEX),
        clues=("=", ":"),
    ),
    PiiFormat(
        "password",
        # Treat a plain word after a colon as prose, as in `Password: required`.
        rf"(?!\w++: ?\p{{L}}++[^{_PASSWORD_DELIMITERS}\p{{L}}\d]*+(?![\p{{L}}\d]))"
        + _assignment_prefix_pattern("password|passwd|pwd")
        + rf"""(?:"[^"\v]++"|'[^'\v]++'|["']?[^{_PASSWORD_DELIMITERS}]*[\p{{L}}\d_])""",
        _make_group_pseudonymizer(
            r"""([^=:]+[=:] ?["']?)(.*[\p{L}\d]|)(.*)""", ALPHANUMERIC
        ),
        clues=("=", ":"),
    ),
    PiiFormat(
        "access_key",
        rf"(?:{'|'.join(_CLOUD_PREFIXES)})[A-Z\d]{{16}}",
        _make_group_pseudonymizer("(....)(.*)()", _BASE_32),
        clues=_CLOUD_PREFIXES,
    ),
    PiiFormat(
        "api_token",
        rf"{_TOKEN_PREFIX}[\w-]{{19,}}\w",
        _make_group_pseudonymizer(f"({_TOKEN_PREFIX})(.*)()", ALPHANUMERIC),
        clues=("_", "xox", "AIza"),
    ),
)


def _matches_prefilter(text: Column, formats: Sequence[PiiFormat]) -> Column:
    """Check whether `text` contains any of the formats' `clues`.

    Java regex alternation is slow, so single characters share a character class and longer substrings use `contains`.
    """
    substrings = sorted({substring for fmt in formats for substring in fmt.clues})
    conditions = [
        text.contains(substring) for substring in substrings if len(substring) != 1
    ]
    if characters := "".join(
        substring for substring in substrings if len(substring) == 1
    ):
        conditions.insert(0, text.rlike(f"[{re.escape(characters)}]"))
    return reduce(operator.or_, conditions)


def _evaluate_match(
    match: Column, formats: Sequence[PiiFormat], cipher: Callable[[str], Feistel]
) -> Column:
    """Return a struct of the matched value (`old`), its pseudonym (`new`, null if invalid), and its `kind`."""

    def try_format(fmt: PiiFormat) -> Column:
        def build_replacement(value: Column) -> Column:
            pseudonym = when(value.isNotNull(), fmt.pseudonym(value, cipher(fmt.kind)))
            return struct(
                value.alias("old"), pseudonym.alias("new"), lit(fmt.kind).alias("kind")
            )

        replacement = (
            let(fmt.value_in(match), build_replacement)
            if fmt.value_in
            else build_replacement(match)
        )
        return when(match.rlike(f"^(?:{fmt.pattern})$"), replacement)

    return when(match != "", coalesce(*map(try_format, formats)))


def _combine_patterns(formats: Sequence[PiiFormat]) -> str:
    return f"(?:{'|'.join(fmt.pattern for fmt in formats)}){_ENDS}"


def _result_struct(text: Column, kinds: Column | None = None) -> Column:
    kinds = array().cast("array<string>") if kinds is None else kinds
    return struct(text.alias("text"), kinds.alias("pii_kinds"))


def _select_non_overlapping(widths: Column) -> Column:
    """Return a boolean mask of non-overlapping spans, where span `i` starts at piece `i` and covers `widths[i]` pieces.

    A regex performs the greedy left-to-right selection in linear time: each width is encoded as a character, and
    each match consumes the number of characters encoded by its first one.
    """
    encoded = array_join(transform(widths, lambda width: char(width)), "")
    span_pattern = "|".join(
        rf"\x{width:02x}[\s\S]{{{width - 1}}}" for width in range(1, 128)
    )
    spans = regexp_extract_all(encoded, lit(span_pattern), 0)
    return flatten(
        transform(
            spans,
            lambda span: transform(indexes(length(span)), lambda index: index == 0),
        )
    )


def _replace_validated_matches(
    text: Column, formats: Sequence[PiiFormat], cipher: Callable[[str], Feistel]
) -> Column:
    """Split the text into pieces at every possible match start, and replace the valid, non-overlapping matches."""
    if not formats:
        return _result_struct(text)
    # Prepend a space so that the first piece never contains a value, whatever the text starts with.
    padded = concat(lit(" "), text)
    matches = regexp_extract_all(
        padded, lit(f"^|{_PIECE_START}(?=({_combine_patterns(formats)})|)"), 1
    )

    def count_pieces(value: Column) -> Column:
        return when(
            value["new"].isNotNull(), size(split(value["old"], _PIECE_START))
        ).otherwise(1)

    def rebuild_text(pieces: Column, values: Column, selected: Column) -> Column:
        def render_span(value: Column, start: Column) -> Column:
            span = array_join(
                transform(
                    indexes(count_pieces(value)), lambda offset: pieces[start + offset]
                ),
                "",
            )
            replaced = concat(value["new"], substr(span, length(value["old"]) + 1))
            return when(
                selected[start],
                when(value["new"].isNotNull(), replaced).otherwise(pieces[start]),
            )

        kinds = F.filter(
            values, lambda value, start: selected[start] & value["new"].isNotNull()
        )["kind"]
        return _result_struct(
            substr(array_join(transform(values, render_span), ""), lit(2)), kinds
        )

    def select_and_replace(values: Column) -> Column:
        pieces = split(padded, _PIECE_START)
        selected = _select_non_overlapping(transform(values, count_pieces))
        return let(
            pieces,
            lambda parts: let(selected, lambda mask: rebuild_text(parts, values, mask)),
        )

    has_candidates = _matches_prefilter(text, formats) & text.rlike(
        _STARTS + _combine_patterns(formats)
    )
    values = transform(matches, lambda match: _evaluate_match(match, formats, cipher))
    return when(has_candidates, let(values, select_and_replace)).otherwise(
        _result_struct(text)
    )


def _replace_pii(
    text: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Return a struct of the rewritten `text` and the replaced `pii_kinds`, in order of appearance.

    Unchecked formats, which can be any length, are matched first in one pass, then checked formats in the gaps.
    """
    # The key ends up in the query plan. Only its digest is used, which has a fixed length for any key.
    cipher = partial(Feistel, hashlib.sha256(key.encode()).hexdigest(), inverse=inverse)
    checked, unchecked = (
        [fmt for fmt in formats if fmt.checked == is_checked]
        for is_checked in (True, False)
    )
    if not unchecked:
        return _replace_validated_matches(text, checked, cipher)
    pattern = _STARTS + _combine_patterns(unchecked)

    def append_value(gap: Column, value: Column) -> Column:
        kinds = array_compact(
            array_append(
                gap["pii_kinds"], when(value["new"].isNotNull(), value["kind"])
            )
        )
        return _result_struct(
            concat_ws("", gap["text"], coalesce(value["new"], value["old"])), kinds
        )

    def concat_parts(parts: Column) -> Column:
        return _result_struct(
            array_join(parts["text"], ""), flatten(parts["pii_kinds"])
        )

    def rebuild_text(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern)).otherwise(array(text))
        gaps = transform(
            gaps, lambda gap: _replace_validated_matches(gap, checked, cipher)
        )
        return let(zip_with(gaps, values, append_value), concat_parts)

    matches = when(
        _matches_prefilter(text, unchecked), regexp_extract_all(text, lit(pattern), 0)
    ).otherwise(array())
    values = transform(matches, lambda match: _evaluate_match(match, unchecked, cipher))
    return when(_matches_prefilter(text, formats), let(values, rebuild_text)).otherwise(
        _result_struct(text)
    )


def pseudonymize(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    inverse: bool = False,
) -> DataFrame:
    """Replace PII in `text` with pseudonyms, and add their count (`n_pseudonyms`) and ordered types (`pii_kinds`).

    All other text is unchanged. If valid values overlap, the leftmost is replaced, which also alters the other.
    Labelled hex secrets need at least 32 digits and prefixed tokens at least 20 characters; email addresses and
    labelled passwords can be any length. Letters outside the Western European alphabets are not replaced.

    With `inverse`, the same key restores the original values, with three exceptions: a date may gain leading zeros, a
    day-first slash date may be parsed month-first, and a pseudonym combined with adjacent digits may pass validation
    by chance. Anyone who can read the query plan can reverse the pseudonyms, so protect the event log like the key.

    Rows are processed independently, so ids and duplicates have no effect, and empty input produces empty output.
    Null and empty texts are unchanged. Runtime is linear in the text length and the number of values. The added
    columns overwrite existing columns of the same name.
    """
    if not key:
        raise ValueError("the key must not be empty")
    # Use a generator so that Spark evaluates the struct once rather than once per field.
    result = inline(array(_replace_pii(col("row.text"), key, formats, inverse)))
    replaced = (
        wrap_rows(docs)
        .select("row", result)
        .withColumn("n_pseudonyms", size("pii_kinds").cast("bigint"))
    )
    return unwrap_rows(replaced, ["text", "n_pseudonyms", "pii_kinds"])
