"""License notice detection at any position in a document, using only Spark built-in functions.

Texts and templates are split into overlapping windows of shingles, each with a banded MinHash
signature. A template becomes a candidate when one of its windows shares a band with a text window.
The match is confirmed if the text around that window contains enough of the template's shingles.

Template band keys are broadcast, so texts are never shuffled; only confirmed matches are.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_size,
    broadcast,
    col,
    collect_set,
    explode,
    inline,
    least,
    lit,
    lower,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shoptrail.llm.documents import doc_id, let, extract_matches, text_or_empty
from shoptrail.llm.license_templates import TEMPLATES, TERMS, Template
from shoptrail.operators.shaping import computed_once, create_literal_df

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 4
WINDOW_STRIDE = 2
BAND_ROWS = 2
MIN_CONTAINMENT = 0.8
FALSE_NEGATIVE_RATE = 1e-4
MAX_TEMPLATE_CHARS = 1_000_000


@dataclass(frozen=True, order=True)
class Layout:
    """Sliding window parameters: ``width`` and ``stride`` in shingles, and number of LSH ``bands``."""

    width: int
    stride: int
    bands: int

    @classmethod
    def for_template(
        cls, num_shingles: int, containment: float, false_negative_rate: float
    ) -> "Layout":
        """Choose a layout that misses an edited template with probability at most ``false_negative_rate``.

        Each edit within the copy removes at least ``SHINGLE_WORDS - 1`` shingles, which bounds the
        number of edits and guarantees an intact run of shingles. Some text window overlaps that run
        by a known amount, giving a lower bound on its Jaccard similarity to a template window. That
        bound determines the number of bands. If the run is too short, the layout uses the run
        length as its width and a stride of 1, which guarantees an exact window match.
        """
        min_shingles = math.ceil(
            Fraction(containment).limit_denominator(10_000) * num_shingles
        )
        max_edits = (num_shingles - min_shingles) // (SHINGLE_WORDS - 1)
        run_length = math.ceil(min_shingles / (max_edits + 1))
        if run_length <= WINDOW_SHINGLES - WINDOW_STRIDE:
            return cls(run_length, 1, 1)
        overlap = min(
            run_length,
            WINDOW_SHINGLES,
            (run_length + WINDOW_SHINGLES - WINDOW_STRIDE + 1) // 2,
        )
        similarity = overlap / (
            WINDOW_SHINGLES + min(WINDOW_SHINGLES, num_shingles) - overlap
        )
        band_miss_prob = 1 - similarity**BAND_ROWS
        num_bands = (
            math.ceil(math.log(false_negative_rate, band_miss_prob))
            if band_miss_prob
            else 1
        )
        return cls(WINDOW_SHINGLES, WINDOW_STRIDE, num_bands)

    def literal(self, stride: int | None = None) -> Column:
        """Return the layout as a struct literal, with ``bands`` as an array of band indices."""
        return struct(
            lit(self.width).alias("width"),
            lit(stride or self.stride).alias("stride"),
            lit(list(range(self.bands))).alias("bands"),
        )


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace ``text`` with an ordered array of shingle hashes, ignoring case and punctuation."""

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(0), F.size(words) - SHINGLE_WORDS)
        hashes = transform(
            starts,
            lambda start: xxhash64(*(words[start + n] for n in range(SHINGLE_WORDS))),
        )
        return when(F.size(words) >= SHINGLE_WORDS, hashes)

    shingle_hashes = let(
        extract_matches(lower("text"), r"[\p{L}\p{N}]+"), hash_shingles
    )
    return computed_once(
        df.withColumn("shingles", shingle_hashes).drop("text"), "shingles"
    )


def _with_band_keys(df: DataFrame, layouts: Column) -> DataFrame:
    """Explode to one row per window and band, adding the window ``start`` and band ``key``."""
    last_index = F.size("shingles") - 1
    window_end = least(col("start") + col("width") - 1, last_index)
    members = {
        f"member_{n}": col("shingles")[least(col("start") + n, window_end)]
        for n in range(WINDOW_SHINGLES)
    }

    def compute_minhash(row: int) -> Column:
        salt = (col("band") * BAND_ROWS + row).cast("long")
        return least(*(xxhash64(col(member).bitwiseXOR(salt)) for member in members))

    return (
        df.filter(col("shingles").isNotNull())
        .select("*", inline(layouts))
        .withColumn("start", explode(sequence(lit(0), last_index, "stride")))
        .withColumns(members)
        .withColumn("band", explode("bands"))
        .withColumn("key", xxhash64("width", *map(compute_minhash, range(BAND_ROWS))))
        .select(*df.columns, "start", "key")
    )


def _index_templates(
    spark: SparkSession,
    templates: Sequence[Template],
    containment: float,
    false_negative_rate: float,
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the shingled templates, their band keys, and the window layouts to apply to texts."""
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"give templates of 1 to {MAX_TEMPLATE_CHARS} characters in all"
        )
    schema = "template int, license string, family string, terms string, text string"
    rows = [(n, t.license, t.family, t.terms, t.text) for n, t in enumerate(templates)]
    templates_df = _with_shingles(
        create_literal_df(spark, rows, StructType.fromDDL(schema))
    )
    sizes = [size for (size,) in templates_df.select(array_size("shingles")).collect()]
    if not all(sizes):
        raise ValueError(f"every template needs at least {SHINGLE_WORDS} words")
    layouts = [
        Layout.for_template(size, containment, false_negative_rate) for size in sizes
    ]
    layouts_by_width = {layout.width: layout for layout in sorted(layouts)}
    template_width = lit([layout.width for layout in layouts])[col("template")]
    dense_layouts = array(
        *(layout.literal(stride=1) for layout in layouts_by_width.values())
    )
    band_keys_df = _with_band_keys(
        templates_df,
        F.filter(dense_layouts, lambda layout: layout["width"] == template_width),
    )
    return (
        templates_df.withColumn("wanted", array_distinct("shingles")).drop("shingles"),
        band_keys_df.select("key", "template").distinct(),
        array(*(layout.literal() for layout in layouts_by_width.values())),
    )


def find_notices(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    containment: float = MIN_CONTAINMENT,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``terms`` and ``containment`` per document and detected license.

    A notice matches if a span of the text contains at least the ``containment`` fraction of a
    template's distinct shingles. Within a license family, only the licenses tied for the highest
    containment are reported. Texts are searched in full; null texts and texts under three words
    never match. Rows with the same ID, including null, are treated as one document.
    """
    if not (0 < containment <= 1 and 0 < false_negative_rate < 1):
        raise ValueError("containment must lie in (0, 1] and miss in (0, 1)")
    templates_df, band_keys_df, layouts = _index_templates(
        docs.sparkSession, templates, containment, false_negative_rate
    )
    windows_df = _with_band_keys(
        _with_shingles(docs.select(doc_id(), text_or_empty())), layouts
    )
    search_radius = F.size("wanted") * 2 + WINDOW_SHINGLES
    lookback = least("start", search_radius)
    context_shingles = F.slice(
        "shingles", col("start") - lookback + 1, lookback + search_radius + 1
    )
    containment_score = F.size(array_intersect("wanted", context_shingles)) / F.size(
        "wanted"
    )
    max_family_containment = F.max("containment").over(
        Window.partitionBy("doc_id", "family")
    )
    return (
        windows_df.join(broadcast(band_keys_df), "key")
        .join(broadcast(templates_df), "template")
        .groupBy("doc_id", "license", "family", "terms")
        .agg(F.max(containment_score).alias("containment"))
        .filter(col("containment") >= containment)
        .withColumn("best", max_family_containment)
        .filter(col("containment") == col("best"))
        .select("doc_id", "license", "terms", "containment")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    containment: float = MIN_CONTAINMENT,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Return each row's ``doc_id`` and strictest ``license``, with its ``terms`` and ``containment``.

    ``licenses`` is a comma-separated list of all licenses reported by :func:`find_notices`. Ties in
    strictness are broken by highest containment, then by the name that sorts last. If no notice is
    found, as with null or empty text, ``licenses`` is empty and the other result columns are null.
    Rows with the same ID, including null, get the same result. Other columns are ignored, and empty
    input produces empty output.
    """
    strictness = array_position(lit(list(TERMS)), col("terms"))
    licenses_df = (
        find_notices(docs, templates, containment, false_negative_rate)
        .groupBy(col("doc_id").alias("found_in"))
        .agg(
            F.max(struct(strictness, "containment", "license", "terms")).alias("top"),
            array_join(sort_array(collect_set("license")), ",").alias("licenses"),
        )
    )
    return (
        docs.select(doc_id())
        .join(licenses_df, col("doc_id").eqNullSafe(col("found_in")), "left")
        .select("doc_id", "top.license", "top.terms", "top.containment", "licenses")
        .fillna({"licenses": ""})
    )
