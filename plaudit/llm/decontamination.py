"""Detect benchmark items in documents, including copies with different numbers, names or units.

1. Tokenize each text into a template. Numbers, names and units are slots, which are replaced with
   typed placeholders; other tokens are case-folded. Punctuation is ignored.
2. Hash-join every sliding window of a document's template with the item windows. A window containing
   only slots would match any table of numbers, so it is joined on its values instead.
3. Each match aligns an item with an offset in a document. The alignment is valid if its slots are
   consistent: a value repeated in the item always has the same replacement, and distinct names
   remain distinct.

Documents are not shuffled as long as the matches are small enough to broadcast. For larger benchmarks,
only the windows that pass a fixed-size Bloom filter are shuffled, and hot keys are salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.arrays import index_range, slice_array
from plaudit.llm.corpus import document_key
from plaudit.operators.scaling import (
    materialize_lookup,
    salted_join,
    with_column_computed_once,
)
from plaudit.session import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeters centimetres
    inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph dollar dollars cent cents euro euros yen usd eur gbp percent degree degrees
""".split()

# Maximum number of 64-bit words in the Bloom filter of item windows. Bounds the broadcast size for any benchmark.
_FILTER_WORDS = 2**20

_CAPITALISED = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+"

# Matches a name of up to three capitalised words, any other word, or a number with its separators.
_TOKEN = rf"{_CAPITALISED}(?: {_CAPITALISED}){{0,2}}|[\p{{L}}\p{{M}}]++|[0-9]++(?:[.,/:][0-9]++){{0,6}}"


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), 0)


def _casefold(token: Column) -> Column:
    return F.replace(F.lower(token), F.lit("ß"), F.lit("ss"))


def _normalize_token(token: Column) -> Column:
    """Case-fold a token and keep its last word, since a name token may include a sentence's capitalised first word."""
    return _casefold(F.substring_index(token, " ", -1))


def _build_template(tokens: Column, mask_names: bool = True) -> Column:
    """Replace slot tokens with placeholders. If ``mask_names`` is false, treat names as ordinary words."""

    def canonicalize(token: Column, casefolded: Column) -> Column:
        starts_with_digit = (token < ":") & (token >= "0")
        word_placeholder = F.when(casefolded.isin(UNITS), UNIT).otherwise(NUMBER)
        placeholder = F.when(starts_with_digit, NUMBER).when(
            casefolded.isin(NUMBER_WORDS + UNITS), word_placeholder
        )
        if mask_names:
            placeholder = placeholder.when(
                (token != casefolded) & token.rlike(f"^{_CAPITALISED}"), NAME
            )
        return placeholder.otherwise(casefolded)

    return F.zip_with(tokens, F.transform(tokens, _casefold), canonicalize)


def _build_item_templates(benchmark: DataFrame, min_item_tokens: int) -> DataFrame:
    """Build two templates per item: one with names masked, and one unmasked to match lowercased or uppercased copies."""
    items = benchmark.select("item_id", "text").distinct()
    items = with_column_computed_once(items, "tokens", _tokenize(F.col("text"))).where(
        F.size("tokens") >= min_item_tokens
    )
    forms = [
        F.struct(
            F.struct(
                "item_id",
                F.xxhash64("text", F.lit(mask_names)).alias("variant"),
                F.size(tokens).alias("length"),
            ).alias("form"),
            _build_template(tokens, mask_names).alias("item_template"),
            _build_template(tokens).alias("item_kinds"),
            F.transform(tokens, _normalize_token).alias("item_values"),
        )
        for mask_names, tokens in (
            (True, F.col("tokens")),
            (False, F.split(F.array_join("tokens", " "), " ")),
        )
    ]
    return items.select(F.inline(F.array(*forms)))


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Prefilter ``windows`` with a Bloom filter of ``index``, keeping all matches and a few false positives."""
    word_index = F.pmod("hash", F.lit(_FILTER_WORDS)).alias("word")
    first_bit, second_bit, third_bit = (
        F.expr(f"shiftleft(1L, int(hash >> {shift} & 63))") for shift in (40, 46, 52)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = F.broadcast(
        index.groupBy(word_index).agg(F.bit_or(mask).alias("bits"))
    )
    candidates = (
        windows.select("*", word_index)
        .join(bloom_filter, "word")
        .where(F.col("bits").bitwiseAND(mask) == mask)
    )
    return candidates.select(windows.columns)


def _item_windows(forms: DataFrame, window_size: int) -> DataFrame:
    """Return each item window's ``form``, ``width``, position (``item_at``), ``hash`` and source sequence (``hashed``)."""
    template = F.col("item_template")
    width = F.col("width")

    def hash_window(start: Column) -> Column:
        kinds = slice_array(template, start, width)
        values = slice_array(F.col("item_values"), start, width)
        only_slots = F.forall(kinds, lambda kind: kind.isin(NUMBER, NAME, UNIT))
        return F.struct(
            start.alias("item_at"),
            F.xxhash64(F.when(only_slots, values).otherwise(kinds)).alias("hash"),
            F.when(only_slots, "values").otherwise("template").alias("hashed"),
        )

    forms_with_width = forms.withColumn(
        "width", F.least(F.size(template), F.lit(window_size))
    )
    return forms_with_width.select(
        "form",
        "width",
        F.inline(F.transform(index_range(F.size(template) - width + 1), hash_window)),
    )


def _document_windows(
    texts: DataFrame, window_specs: list[tuple[str, int]]
) -> DataFrame:
    """Return ``doc``, ``at`` and ``hash`` for every window of each (sequence name, width) in ``window_specs``.

    Hashing after the explode runs in generated code, which is much faster than hashing inside a lambda.
    """
    sequences = {
        "template": _build_template(F.col("tokens")),
        "values": F.transform("tokens", _normalize_token),
    }
    tokenized = with_column_computed_once(texts, "tokens", _tokenize(F.col("text")))
    for name in dict(window_specs):
        tokenized = with_column_computed_once(tokenized, name, sequences[name])
    start = F.col("at")
    hashes = (
        F.when(
            start + width <= F.size(name),
            F.xxhash64(*(F.col(name)[start + offset] for offset in range(width))),
        )
        for name, width in window_specs
    )
    positions = tokenized.select(
        "doc", *dict(window_specs), F.posexplode("template").alias("at", "token")
    )
    return positions.select("doc", "at", F.explode(F.array(*hashes)).alias("hash"))


def _find_alignments(texts: DataFrame, forms: DataFrame, window_size: int) -> DataFrame:
    """Return ``doc``, ``form``, the item's ``offset`` in the document, and the ``starts`` of its matching windows."""
    index = materialize(_item_windows(forms, window_size))
    window_specs = {
        ("template", window_size),
        *map(tuple, index.select("hashed", "width").distinct().collect()),
    }
    windows = _document_windows(texts, sorted(window_specs))
    matches = salted_join(
        _apply_bloom_filter(windows, index),
        index.select("hash", "form", "item_at"),
        ["hash"],
    )
    offset = (F.col("at") - F.col("item_at")).alias("offset")
    return matches.groupBy("doc", "form", offset).agg(
        F.collect_set("item_at").alias("starts")
    )


def _compare(texts: DataFrame, forms: DataFrame, alignments: DataFrame) -> DataFrame:
    """Add ``pairs``, holding each item token's kind and value, plus the document's value if the tokens match."""

    def with_passage(alignment: Column) -> Column:
        passage = F.transform(
            index_range(alignment["form"]["length"]),
            lambda i: F.get("tokens", alignment["offset"] + i),
        )
        return alignment.withField("passage", passage)

    def compare_token(token: Column) -> Column:
        kind = token["item_kinds"]
        item_value = token["item_values"]
        doc_value = _normalize_token(token["passage"])
        is_match = (kind == token["passage_kinds"]) | (item_value == doc_value)
        return F.struct(
            kind.alias("kind"),
            item_value.alias("value"),
            F.when(is_match, doc_value).alias("found"),
        )

    doc_alignments = alignments.groupBy("doc").agg(
        F.collect_list(F.struct("form", "offset", "starts")).alias("places")
    )
    candidate_docs = with_column_computed_once(
        texts.join(materialize_lookup(doc_alignments), "doc"),
        "tokens",
        _tokenize(F.col("text")),
    )
    passages = candidate_docs.select(
        "doc", F.inline(F.transform("places", with_passage))
    )
    aligned = salted_join(passages, forms, ["form"])
    aligned = with_column_computed_once(
        aligned, "passage_kinds", _build_template(F.col("passage"))
    )
    pairs = F.transform(
        F.arrays_zip("item_kinds", "item_values", "passage_kinds", "passage"),
        compare_token,
    )
    return with_column_computed_once(aligned, "pairs", pairs)


def _slots_consistent(matched_pairs: Column) -> Column:
    """Check that each slot value has a single replacement and that no two names share a replacement."""
    bindings = F.array_distinct(
        F.filter(matched_pairs, lambda pair: pair["kind"].isin(NUMBER, NAME, UNIT))
    )
    name_bindings = F.filter(bindings, lambda pair: pair["kind"] == NAME)
    has_single_replacement = F.size(F.array_distinct(bindings["value"])) == F.size(
        bindings
    )
    return has_single_replacement & (
        F.size(F.array_distinct(name_bindings["found"])) == F.size(name_bindings)
    )


def _is_wording_preserved(pairs: Column, min_words: int) -> Column:
    """Check that at least ``min_words`` words are unchanged, or all words of a shorter item that has at least two.

    Unchanged names count as words, since a sentence's first word is indistinguishable from a name.
    """
    words = F.filter(pairs, lambda pair: ~pair["kind"].isin(NUMBER, UNIT))
    n_unchanged = F.size(F.filter(words, lambda pair: pair["found"] == pair["value"]))
    return n_unchanged >= F.least(F.lit(min_words), F.greatest(F.size(words), F.lit(2)))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
    min_agreement: float = 0.8,
    min_item_tokens: int = 4,
    min_words: int = 3,
) -> DataFrame:
    """Search every row of ``docs`` for the items of ``benchmark`` (``item_id``, ``text``).

    An alignment requires ``window_size`` consecutive matching template tokens, or a full match of a
    shorter item. It is valid if ``min_tokens`` consecutive tokens match verbatim, or if its slots are
    consistent and it preserves ``min_words`` of the item's words (all of them for a shorter item with
    at least two), however many slots changed. Without that wording any list of numbers would match, so
    at least half of the matched tokens must then be unchanged. An item has leaked if the windows of its
    valid alignments cover ``min_tokens`` of its tokens, or if one valid alignment matches a
    ``min_agreement`` fraction of the whole item.

    Returns one row per input row: ``doc_id``, ``contaminated``, the sorted ``item_ids``,
    ``reparameterised`` (whether any leaked item has changed slots) and ``text_hash``.

    Null and empty texts are clean. Items with fewer than ``min_item_tokens`` tokens, including null and
    empty ones, are indistinguishable from ordinary prose and never match. Rows and items with null ids
    are searched normally. Duplicate rows get identical results, and ``item_ids`` is deduplicated.
    Thresholds are inclusive. Texts are never truncated, and other columns are ignored. An empty
    benchmark leaves every document clean, and empty ``docs`` produces no rows.
    """
    texts = docs.select(document_key().alias("doc"), "text")
    forms = materialize(_build_item_templates(benchmark, max(min_item_tokens, 1)))
    comparisons = _compare(texts, forms, _find_alignments(texts, forms, window_size))

    matched_pairs = F.filter("pairs", lambda pair: pair["found"].isNotNull())
    n_changed = F.size(F.filter("pairs", lambda pair: pair["found"] != pair["value"]))
    exact_match_flags = F.transform(
        "pairs", lambda pair: F.when(pair["found"] == pair["value"], "=").otherwise(" ")
    )
    has_verbatim_run = F.array_join(exact_match_flags, "").contains("=" * min_tokens)
    is_similar = _is_wording_preserved(F.col("pairs"), min_words) | (
        2 * n_changed <= F.size(matched_pairs)
    )
    valid_alignments = comparisons.where(
        has_verbatim_run | (_slots_consistent(matched_pairs) & is_similar)
    )
    covered_positions = F.transform(
        F.array_distinct(F.flatten(F.collect_set("starts"))),
        lambda start: F.sequence(
            start, F.least(start + window_size, F.col("form.length")) - 1
        ),
    )
    match_stats = valid_alignments.groupBy("doc", "form").agg(
        F.size(F.array_distinct(F.flatten(covered_positions))).alias("n_covered"),
        F.max(F.size(matched_pairs) / F.size("pairs")).alias("agreement"),
        F.bool_or(n_changed > 0).alias("changed"),
    )
    leaks = match_stats.where(
        (F.col("n_covered") >= min_tokens) | (F.col("agreement") >= min_agreement)
    )
    leaks_by_doc = leaks.groupBy("doc").agg(
        F.collect_set("form").alias("forms"), F.bool_or("changed").alias("changed")
    )
    return (
        texts.select("doc")
        .join(leaks_by_doc.hint("merge"), "doc", "left")
        .select(
            "doc.doc_id",
            F.col("forms").isNotNull().alias("contaminated"),
            F.coalesce(
                F.sort_array(F.array_distinct("forms.item_id")), F.array()
            ).alias("item_ids"),
            F.coalesce("changed", F.lit(False)).alias("reparameterised"),
            "doc.text_hash",
        )
    )
