"""Detect licences by the digest of their canonical form.

Normalisation follows the SPDX matching guidelines. Documents and the catalogue are normalised by
the same Spark expression, so a change to the rules applies to both.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.documents import let
from driftwatch.llm.known_licenses import known_texts
from driftwatch.llm.staging import stage
from driftwatch.operators.joins import lookup_join

# Broadcast catalogues with up to this many digests, as they take only a few megabytes.
MAX_BROADCAST_DIGESTS = 100_000

# Maps each variant to its canonical spelling. Replacements also apply within longer words.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Require a symbol, year or placeholder after "copyright", since licence terms use the word too.
_COPYRIGHT_LINE = (
    r"^[^\p{L}\p{N}]{0,16}(?:copyright\s*(?:\(c\)|[©\d<\[{])|©|\(c\)\s*\d{4})"
)
_LIST_MARKER = r"^[^\p{L}\p{N}]{0,16}(?:\d{1,2}|[a-z]|[ivx]{1,4})[.)]\s"


def canonical_lines(text: Column) -> Column:
    """Normalise each line to lower-case letters and digits with canonical spelling.

    List markers are stripped. Copyright lines become null, and lines without content become empty.
    """
    text = F.lower(F.coalesce(text, F.lit("")))
    for variant, standard in SPELLING_VARIANTS.items():
        text = F.replace(text, F.lit(variant), F.lit(standard))

    def canonical(line: Column) -> Column:
        prefix = F.substring(line, 1, 40)
        marker_length = F.length(F.regexp_extract(prefix, _LIST_MARKER, 0))
        content = F.regexp_replace(
            F.substr(line, marker_length + 1), r"[^\p{L}\p{N}]+", ""
        )
        return F.when(~prefix.rlike(_COPYRIGHT_LINE), content)

    return F.transform(F.split(text, "\n"), canonical)


def license_catalog(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Return built-in ``license`` and ``text`` rows, plus any ``<licence>.txt`` in ``folder``."""
    builtin_licenses = spark.createDataFrame(
        known_texts(), "license string, text string"
    )
    if folder is None:
        return builtin_licenses
    custom_licenses = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    license_name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return builtin_licenses.union(custom_licenses.select(license_name, "value"))


def scan_licenses(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each document's whole text, paragraphs and lines against a `license_catalog`.

    Returns one row per document: ``doc_id``, the ``digest`` of its canonical text (SHA-256, hex),
    ``is_license_text`` (whether the whole text matches), its sorted ``licenses``, and ``matches``:
    each ``license`` with its widest matching ``scope`` (text, paragraph or line). Only digests are
    shuffled.

    A null, empty or copyright-only text gets the digest of the empty string and no licence. A text
    shared by two licences matches both. Rows are deduplicated by id and canonical text, with null
    ids treated as equal. Other columns are ignored, and empty input returns no rows.
    """
    catalog_digests = stage(
        catalog.select(
            "license", _concat_lines(canonical_lines(F.col("text"))).alias("canonical")
        )
        .filter("license IS NOT NULL AND canonical != ''")
        .groupBy(_digest(F.col("canonical")).alias("part_digest"))
        .agg(F.collect_set("license").alias("licenses"))
    )
    if catalog_digests.count() <= MAX_BROADCAST_DIGESTS:
        catalog_digests = F.broadcast(catalog_digests)

    part_digests = docs.select(
        "doc_id", F.inline(let(canonical_lines(F.col("text")), _parts))
    )
    part_matches = F.transform(
        "licenses",
        lambda name: F.struct(name.alias("license"), F.col("scope").alias("scope")),
    )
    doc_matches = F.col("matches")
    return (
        lookup_join(part_digests, catalog_digests, ["part_digest"], "left")
        .filter("scope = 'text' OR licenses IS NOT NULL")
        .groupBy("doc_id", "digest")
        .agg(
            F.sort_array(
                F.array_distinct(F.flatten(F.collect_set(part_matches)))
            ).alias("matches")
        )
        .select(
            "doc_id",
            F.lower(F.hex("digest")).alias("digest"),
            F.array_contains(doc_matches["scope"], "text").alias("is_license_text"),
            F.array_distinct(doc_matches["license"]).alias("licenses"),
            "matches",
        )
    )


def _parts(lines: Column) -> Column:
    """Hash a text and its distinct paragraphs and lines, tagging each with the full-text digest."""
    paragraphs = F.transform(
        F.split(F.concat_ws("\n", lines), "\n\n"),
        lambda text: F.replace(text, F.lit("\n")),
    )

    def hash_by_scope(text: Column, paragraphs: Column, digest: Column) -> Column:
        excluded = F.array(text, F.lit(""))
        by_scope = {
            "text": F.array(digest),
            "paragraph": F.transform(F.array_except(paragraphs, excluded), _digest),
            "line": F.transform(
                F.array_except(F.array_compact(lines), F.concat(excluded, paragraphs)),
                _digest,
            ),
        }
        return F.concat(
            *(_label_parts(parts, scope, digest) for scope, parts in by_scope.items())
        )

    def build_parts(text: Column) -> Column:
        return let(
            paragraphs,
            lambda paragraphs: let(
                _digest(text), lambda digest: hash_by_scope(text, paragraphs, digest)
            ),
        )

    return let(_concat_lines(lines), build_parts)


def _label_parts(part_digests: Column, scope: str, text_digest: Column) -> Column:
    return F.transform(
        part_digests,
        lambda part: F.struct(
            text_digest.alias("digest"),
            F.lit(scope).alias("scope"),
            part.alias("part_digest"),
        ),
    )


def _concat_lines(lines: Column) -> Column:
    return F.concat_ws("", lines)


def _digest(canonical: Column) -> Column:
    return F.unhex(F.sha2(canonical, 256))
