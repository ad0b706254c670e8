"""Pseudonymise personal data with realistic, format-preserving surrogates, using only Spark SQL.

Each surrogate is derived from an HMAC of the entity under a secret key. Characters are replaced within
the same class and script, and the result is formatted to match each mention. Every mention of an entity
therefore gets the same surrogate in every document. Corpus-wide collision checks regenerate any surrogate
that matches a real entity or is already assigned, so distinct entities remain distinct.
Given names are instead permuted within their gender and script, which cannot cause collisions.
"""

from __future__ import annotations

import hashlib
import hmac
import string
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.arrays import total
from plaudit.llm.corpus import document_key, unique_column_name
from plaudit.llm.entities import (
    GIVEN_NAME,
    GIVEN_NAMES,
    GROUPED_ENTITY_TYPES,
    SURNAME,
    EntityDetector,
    split_mention_part,
    normalize_entity,
)
from plaudit.operators.merging import prefilter_by_keys
from plaudit.operators.scaling import (
    materialize_lookup,
    join_group_aggregates,
    with_column_computed_once,
)
from plaudit.session import materialize

# After this many collisions, assume the format's value space is exhausted and add a character to the surrogate.
_DRAWS_PER_LENGTH = 4


def _span(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Replacement alphabet for each regex character class. The first match wins; unmatched characters are unchanged.
_ALPHABETS = {
    "0-9": string.digits,
    "A-Z": string.ascii_uppercase,
    "aeiouà-åè-ïò-öù-ü": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "аеёиоуыэюя": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "αάεέηήιίοόυύωώ": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsArabic}": _span("ب", "غ"),
    r"\p{IsHebrew}": _span("א", "ת"),
    "क-ह": _span("क", "न"),
    r"\p{IsHiragana}": _span("か", "も"),
    r"\p{IsKatakana}": _span("カ", "モ"),
    r"\p{IsHangul}": _span("가", "갿"),
    r"\p{IsHan}": _span("一", "仿"),
    r"\p{L}": string.ascii_lowercase,
}


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, pos_from_right: Column) -> Column:
        return (
            F.when(pos_from_right % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return total(F.transform(_split_characters(F.reverse(digits)), weight_digit))


def _with_iban_check_digits(candidate: Column, original: Column) -> Column:
    """Set the check digits of an IBAN (without country code) so it is valid if and only if ``original`` is."""

    def update_mod97(acc: Column, char: Column) -> Column:
        digits = F.conv(char, 36, 10)
        return F.concat(acc.cast("string"), digits).cast("int") % 97

    old_bban, new_bban = (F.substr(iban, F.lit(3)) for iban in (original, candidate))
    old_remainder, new_remainder = (
        F.aggregate(_split_characters(bban), F.lit(0), update_mod97)
        for bban in (old_bban, new_bban)
    )
    # In the mod-97 check, the country code and check digits add six digits after the BBAN. Check digits range from 02 to 98.
    check_digits = (
        F.pmod(
            F.left(original, F.lit(2)).cast("int")
            + (old_remainder - new_remainder) * 10**6
            - 2,
            F.lit(97),
        )
        + 2
    )
    return F.concat(F.lpad(check_digits.cast("string"), 2, "0"), new_bban)


def _generate_surrogates(pending_df: DataFrame, key: bytes, attempt: int) -> DataFrame:
    """Add a candidate ``surrogate`` with the same format as each ``value``."""
    kind = F.col("kind")
    value = F.col("value")
    candidate = F.col("drawn")
    extra_length = attempt // _DRAWS_PER_LENGTH

    def random_int(pos: Column, upper_bound: Column | int) -> Column:
        return F.pmod(F.xxhash64("digest", pos), F.lit(upper_bound)).cast("int")

    def random_char(alphabet: str, pos: Column) -> Column:
        return F.substring(F.lit(alphabet), random_int(pos, len(alphabet)) + 1, 1)

    def replace_char(char: Column, pos: Column) -> Column:
        replacement = F.when((pos == 0) & (kind == "card"), char).when(
            (pos == 0) & char.between("1", "9"), random_char("23456789", pos)
        )
        for hex_letters in ("abcdef", "ABCDEF"):
            replacement = replacement.when(
                F.col("is_hex") & F.lit(hex_letters).contains(char),
                random_char(hex_letters, pos),
            )
        for char_class, alphabet in _ALPHABETS.items():
            replacement = replacement.when(
                char.rlike(f"[{char_class}]"), random_char(alphabet, pos)
            )
        return replacement.otherwise(char)

    def replace_octet(octet: Column, pos: Column) -> Column:
        if extra_length:
            # After repeated collisions, stop preserving each octet's digit count. Exceed 255 only as a last resort.
            return random_int(pos, 256 * 2 ** (extra_length // 8))
        return F.element_at(
            F.array(
                1 + random_int(pos, 9),
                10 + random_int(pos, 90),
                100 + random_int(pos, 155),
            ),
            F.length(octet),
        )

    template = F.concat(
        F.repeat(F.regexp_extract(value, r"[\p{L}0-9]", 0), extra_length), value
    )
    template = F.when(value.rlike(r"[\p{L}0-9]"), template).otherwise(
        F.concat(value, F.lit("0" * (extra_length + 1)))
    )
    df = with_column_computed_once(
        pending_df,
        "digest",
        hmac_sha256(key, F.concat_ws(":", kind, F.lit(attempt), value)),
    )
    df = with_column_computed_once(
        df, "is_hex", (kind == "secret") & value.rlike(r"^[\p{XDigit}-]+$")
    )
    df = with_column_computed_once(
        df,
        "drawn",
        F.array_join(F.transform(_split_characters(template), replace_char), ""),
    )
    payload = F.left(candidate, F.length(candidate) - 1)
    check_digit = F.pmod(
        _luhn_sum(value) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
    )
    surrogate = (
        F.when(kind == "card", F.concat(payload, check_digit.cast("string")))
        .when(kind == "iban", _with_iban_check_digits(candidate, value))
        .when(
            kind == "ip",
            F.array_join(
                F.transform(F.split(value, r"\."), replace_octet).cast("array<string>"),
                ".",
            ),
        )
        .otherwise(candidate)
    )
    return df.select(*pending_df.columns, surrogate.alias("surrogate"))


def _name_permutation(
    key: bytes, given_names: Mapping[tuple[str, str], Sequence[str]]
) -> Column:
    """Map each given name to the next one in its list, in a cyclic order determined by the secret key."""
    pairs = []
    for names in given_names.values():
        shuffled_names = sorted(
            (name.lower() for name in names),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        pairs += zip(shuffled_names, shuffled_names[1:] + shuffled_names[:1])
    if any(old == new for old, new in pairs) or len(dict(pairs)) < len(pairs):
        raise ValueError(
            "each list needs two given names at least, and no name may be listed twice"
        )
    return F.str_to_map(F.lit(",".join(f"{old}:{new}" for old, new in pairs)))


def assign_surrogates(entities_df: DataFrame, key: bytes) -> DataFrame:
    """Add a ``surrogate`` to ``entities_df``, which must be materialised and distinct on ``kind`` and ``value``.

    Within a kind, each surrogate differs from every real value and every other surrogate. When several
    entities generate the same candidate, the smallest value keeps it and the others are retried.
    """
    surrogate_keys = ["kind", "surrogate"]
    assigned_df = entities_df.withColumn("surrogate", F.col("value")).limit(0)
    pending_df = entities_df
    for attempt in count():
        candidates_df = materialize(_generate_surrogates(pending_df, key, attempt))
        if not candidates_df.count():
            return assigned_df
        reserved_df = (
            entities_df.select("kind", "value")
            .union(assigned_df.select(surrogate_keys))
            .toDF(*surrogate_keys)
        )
        available_df = candidates_df.join(
            prefilter_by_keys(reserved_df, candidates_df, surrogate_keys).hint("merge"),
            surrogate_keys,
            "left_anti",
        )
        min_entity = F.min_by(F.struct(*entities_df.columns), "value").alias("entity")
        accepted_df = materialize(
            available_df.groupBy(surrogate_keys)
            .agg(min_entity)
            .select("entity.*", "surrogate")
        )
        assigned_df = assigned_df.unionByName(accepted_df)
        pending_df = candidates_df.select(entities_df.columns).join(
            accepted_df.hint("merge"), ["kind", "value"], "left_anti"
        )


def _match_mention_format(kind: Column, core: Column, surrogate: Column) -> Column:
    """Format the surrogate with the separators and capitalisation of the original mention."""
    extra_length = F.length(surrogate) - F.regexp_count(core, F.lit("[A-Z0-9]"))

    def replace_alphanumeric(char: Column, pos: Column) -> Column:
        surrogate_pos = F.regexp_count(F.left(core, pos + 1), F.lit("[A-Z0-9]"))
        return F.when(
            char.rlike("[A-Z0-9]"), F.substring(surrogate, surrogate_pos, 1)
        ).otherwise(char)

    def match_case(char: Column, pos: Column) -> Column:
        is_upper = F.substring(core, pos + 1, 1).rlike(r"\p{Lu}")
        return F.when(is_upper, F.upper(char)).otherwise(char)

    with_separators = F.concat(
        F.array_join(F.transform(_split_characters(core), replace_alphanumeric), ""),
        F.right(surrogate, extra_length),
    )
    case_matched = F.array_join(
        F.transform(_split_characters(surrogate), match_case), ""
    )
    return (
        F.when(kind.isin(*GROUPED_ENTITY_TYPES), with_separators)
        .when(kind.isin("secret", "ip"), surrogate)
        .otherwise(case_matched)
    )


def _extract_mention_parts(docs: DataFrame, detector: EntityDetector) -> DataFrame:
    """Return one row per (``doc``, ``mention``, ``part``), with its ``kind``, components and normalised ``value``."""
    texts_df = docs.select(document_key().alias("doc"), "text")

    def find_mentions(surnames: Column | None = None) -> Column:
        return F.transform(
            F.regexp_extract_all("text", detector.pattern(surnames), 0), detector.parts
        )

    matched_df = with_column_computed_once(texts_df, "mentions", find_mentions()).where(
        F.size("mentions") > 0
    )
    surnames = F.array_distinct(
        F.filter(F.flatten("mentions"), lambda part: part["kind"] == SURNAME)["surface"]
    )
    second_pass_mentions = find_mentions(F.sort_array(surnames, asc=False))
    all_mentions = F.when(F.size(surnames) > 0, second_pass_mentions).otherwise(
        F.col("mentions")
    )
    mentions_df = matched_df.select(
        "doc", F.posexplode(all_mentions).alias("mention", "parts")
    )
    parts_df = mentions_df.select(
        "doc", "mention", F.posexplode("parts").alias("part", "found")
    )
    kind = F.col("found.kind")
    parts_df = parts_df.withColumns(
        {"kind": kind, **split_mention_part(kind, F.col("found.surface"))}
    ).drop("found")
    return parts_df.withColumn("value", normalize_entity(F.col("kind"), F.col("core")))


def _build_replacements(
    parts_df: DataFrame,
    key: bytes,
    given_names: Mapping[tuple[str, str], Sequence[str]],
) -> DataFrame:
    """Collect ``parts`` per ``doc`` in text order, each with its replacement (``written``) and any original ``surname``."""
    kind, core = F.col("kind"), F.col("core")
    entities_df = materialize(
        parts_df.where(kind.isNotNull()).groupBy("kind", "value").count()
    )
    name_surrogate = _name_permutation(key, given_names)[F.col("value")]
    names_df = entities_df.where(kind == GIVEN_NAME).withColumn(
        "surrogate", name_surrogate
    )
    surrogates_df = assign_surrogates(
        entities_df.where(kind != GIVEN_NAME), key
    ).unionByName(names_df)
    resolved_df = join_group_aggregates(
        parts_df.where(kind.isNotNull()),
        surrogates_df,
        ["kind", "value"],
        F.col("count"),
    )
    with_titles_df = resolved_df.unionByName(
        parts_df.where(kind.isNull()), allowMissingColumns=True
    )

    replacement = F.concat_ws(
        "", "lead", _match_mention_format(kind, core, F.col("surrogate")), "tail"
    ).alias("written")
    surname = F.when(kind == SURNAME, F.concat(core, "tail")).alias("surname")
    sorted_parts = F.sort_array(
        F.collect_set(F.struct("mention", "part", "kind", replacement, surname))
    )
    return with_titles_df.groupBy("doc").agg(sorted_parts.alias("parts"))


def _replace_mentions(text: Column, parts: Column, detector: EntityDetector) -> Column:
    """Replace the mentions in the text. Mentions never contain a newline, so it is safe to use as a delimiter."""
    delimited_parts = F.transform(
        parts,
        lambda part: F.concat(
            F.when(part["part"] == 0, "\n").otherwise(" "), part["written"]
        ),
    )
    mentions = F.split(F.array_join(delimited_parts, ""), "\n")
    surnames = F.sort_array(
        F.array_distinct(F.array_compact(parts["surname"])), asc=False
    )
    gaps = F.split(text, detector.pattern(surnames))
    return F.array_join(
        F.zip_with(mentions, gaps, lambda mention, gap: F.concat(mention, gap)), ""
    )


def replace_personal_data(
    docs: DataFrame,
    key: bytes,
    given_names: Mapping[tuple[str, str], Sequence[str]] = GIVEN_NAMES,
    replacements_col: str = "replaced",
) -> DataFrame:
    """Return every row of ``docs`` with the personal data in ``text`` replaced by surrogates.

    Detects email addresses; phone, card, account and social security numbers; IPv4 addresses; access
    keys; and person names (a listed given name or a title, the surname after it, and that surname
    anywhere else in the document). Country codes, top-level domains, titles, gendered suffixes, a card's
    first digit and the validity of card and IBAN check digits are preserved. Anyone with ``key`` can test
    guesses of the original values. The key can be recovered from Spark query plans, so protect event logs too.

    The ``replacements_col`` column lists the ``kind`` and ``surrogate`` of each replacement in text order
    and overwrites any existing column of that name; all other columns pass through. Texts that are null,
    empty or free of personal data are unchanged. Ids may be null or duplicated, and duplicate rows get
    identical results. Texts are never truncated, and empty input produces empty output.
    """
    detector = EntityDetector(given_names)
    replacements_df = _build_replacements(
        materialize(_extract_mention_parts(docs, detector)), key, given_names
    )
    temp_col = unique_column_name(docs, "rewrite")
    lookup_df = materialize_lookup(
        replacements_df.select(F.struct("doc", "parts").alias(temp_col))
    )
    text = F.col("text")
    parts = F.col(temp_col)["parts"]
    replacement_list = F.transform(
        F.filter(parts, lambda part: part["kind"].isNotNull()),
        lambda part: F.struct(
            part["kind"].alias("kind"), part["written"].alias("surrogate")
        ),
    )
    updated_cols = {
        "text": F.when(parts.isNull(), text).otherwise(
            _replace_mentions(text, parts, detector)
        ),
        replacements_col: F.coalesce(replacement_list, F.array()),
    }
    return (
        docs.join(lookup_df, document_key() == F.col(temp_col)["doc"], "left")
        .withColumns(updated_cols)
        .drop(temp_col)
    )
