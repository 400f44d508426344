"""Detect licences by hashing canonicalized text.

Canonicalization removes differences that don't affect a licence's meaning: case, punctuation,
whitespace, list numbering, copyright lines and spelling variants. The resulting digest is joined
to the digests of known licence texts. Matching is therefore exact: changing one word prevents a
match, and a text that only mentions a licence doesn't match. Line wrapping may differ, as long as
each copyright notice stays on its own line.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    inline,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    url_decode,
    when,
)

from leadmill.functions.columns import ColumnOrName
from leadmill.llm.known_licences import iter_licence_texts
from leadmill.operators.evaluation import compute_once, spread
from leadmill.storage.folder import escape_glob
from leadmill.storage.scratch import materialize

# Indentation, comment markers and bullets.
_MARGIN_CHARS = r" \t\r#/*;%!(<>'=-"
# A copyright notice with a symbol, year or placeholder, up to "all rights reserved" or end of line.
_COPYRIGHT_LINE = (
    rf"(?md)^[{_MARGIN_CHARS}]{{0,80}}?"
    r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[\[<{]y)|©|\(c\)[ \t]*+\d{4})"
    r".*?(?:(?=all rights reserved)|\n|\z)"
)
# Match list numbers only at the start of a paragraph or clause. A number that just starts a line
# may come from line wrapping (e.g. after "section") and is kept. The leading character class
# rejects most positions cheaply.
_LIST_NUMBER = (
    rf"([.:;\n](?:(?<!\n)\s|(?<=\n)[{_MARGIN_CHARS}]{{0,80}}+\n)[\s{_MARGIN_CHARS}]{{0,200}}+)"
    r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\s)"
)

# Maps equivalent spellings to their canonical form.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organis": "organiz",
    "per cent": "percent",
    "programme": "program",
    "recognis": "recogniz",
    "sub licens": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
_MAX_BROADCAST_CATALOGUE_ROWS = 1_000_000


def build_licence_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue as ``licence`` and ``text`` columns. Callers may extend it."""
    licence_ids, texts = zip(*iter_licence_texts())
    return spark.createDataFrame(
        pa.table({"licence": list(licence_ids), "text": list(texts)})
    )


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of UTF-8 files with one licence text each, such as the SPDX licence list.

    Use this for licences that are too long to be built in. The ``licence`` column is the file name
    without any ``.txt`` suffix. Empty files match nothing, and an empty directory returns no rows.
    """
    files_df = spark.read.text(escape_glob(directory), wholetext=True)
    # File names are percent-encoded. Escape plus signs so they aren't decoded as spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    licence_id = regexp_replace(file_name, r"\.txt$", "")
    return files_df.select(licence_id.alias("licence"), col("value").alias("text"))


def canonical_digest(text: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of the canonicalized text, treating null as empty."""
    return _hash_canonical_lines(_canonicalize_lines(text))


def scan_licences(documents: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with the sorted ``licences`` and ``matches`` found in its ``text``.

    The full text, each paragraph and each line are all looked up, since a notice is usually a
    header or footer. Each match has a ``licence``, a ``scope`` (``text``, ``paragraph`` or
    ``line``) and a ``digest``. ``is_licence_text`` is true if the full text matched, in which case
    paragraph and line matches don't contribute to ``licences``.

    Null or empty text matches nothing, and a text listed under several licences matches all of
    them. Catalogue rows with a null licence or text are ignored. Rows sharing a ``doc_id``,
    including null, each get all matches for that ID. Other columns are ignored, and empty input
    returns no rows.
    """
    texts_df = catalogue.dropna(subset=["licence", "text"])
    texts_df = compute_once(
        texts_df.select("licence", "text"), text=_canonicalize_lines("text")
    )
    lookup_df = texts_df.select(
        "licence",
        _hash_canonical_lines("text").alias("digest"),
        _canonical_byte_length("text").alias("n"),
    )
    lookup_df = materialize(
        lookup_df.filter(col("n") > 0).distinct(), "licence-digests"
    )
    row_count, min_length, max_length = lookup_df.agg(
        count("*"), F.min("n"), F.max("n")
    ).first()
    lookup_df = lookup_df.select("licence", "digest")
    lookup_df = (
        broadcast(lookup_df)
        if row_count <= _MAX_BROADCAST_CATALOGUE_ROWS
        else lookup_df
    )

    def tag_with_scope(scope: str, segments: Column) -> Column:
        scope_col = lit(scope).alias("scope")
        return transform(
            segments, lambda segment: struct(scope_col, segment.alias("part"))
        )

    def split_segments(separator: str) -> Column:
        has_separator = col("lines").contains(separator)
        return when(has_separator, split("lines", f"[\f{separator}]")).otherwise(
            array()
        )

    segments = concat(
        tag_with_scope("text", array("lines")),
        tag_with_scope("paragraph", split_segments("\f")),
        tag_with_scope("line", split_segments("\n")),
    )
    keyed_df = documents.select(
        struct("doc_id").alias("key"), col("text").cast("string")
    )
    canonical_df = compute_once(spread(keyed_df), lines=_canonicalize_lines("text"))
    segments_df = canonical_df.select("key", inline(segments))
    # Spelling replacements never halve or double the length, so segments out of range can't match.
    is_candidate = _canonical_byte_length("part").between(
        (min_length or 2) / 2, (max_length or 0) * 2
    )
    matches_df = (
        compute_once(
            segments_df.filter(is_candidate), digest=_hash_canonical_lines("part")
        )
        .join(lookup_df, "digest")
        .groupBy("key")
        .agg(
            sort_array(collect_set(struct("licence", "scope", "digest"))).alias(
                "matches"
            )
        )
    )
    matches = coalesce("matches", array())
    full_text_matches = F.filter(matches, lambda match: match["scope"] == "text")
    selected_matches = when(size(full_text_matches) > 0, full_text_matches).otherwise(
        matches
    )
    return (
        keyed_df.select("key")
        .join(matches_df, "key", "left")
        .select(
            "key.doc_id",
            array_distinct(selected_matches["licence"]).alias("licences"),
            (size(full_text_matches) > 0).alias("is_licence_text"),
            matches.alias("matches"),
        )
    )


def _canonicalize_lines(text: ColumnOrName) -> Column:
    """Normalize text to lowercase words separated by a single space, line feed or form feed.

    A form feed represents a blank line. A line containing only comment markers isn't blank.
    """
    text = replace(lower(coalesce(text, lit(""))), lit("&"), lit(" and "))
    text = regexp_replace(text, _COPYRIGHT_LINE, "")
    # Prepend a full stop so that a list number at the start of the text also matches.
    text = regexp_replace(concat(lit(". "), text), _LIST_NUMBER, "$1")
    text = regexp_replace(text, r"\n[ \t\r]*+\n", "\f")
    text = regexp_replace(text, r"[^\p{L}\p{N}\n\f]{2,}+|[^\p{L}\p{N}\n\f ]", " ")
    return regexp_replace(
        text, r"(?=[ \n\f]{2})(?:[ \n]*+(\f)| ?(\n))[ \n\f]*+", "$1$2"
    )


def _unwrap_lines(lines: ColumnOrName) -> Column:
    return trim(replace(replace(lines, lit("\n"), lit(" ")), lit("\f"), lit(" ")))


def _canonical_byte_length(lines: ColumnOrName) -> Column:
    return octet_length(_unwrap_lines(lines))


def _hash_canonical_lines(lines: ColumnOrName) -> Column:
    text = _unwrap_lines(lines)
    for variant, canonical in _SPELLING_VARIANTS.items():
        text = replace(text, lit(variant), lit(canonical))
    return sha2(text, 256)
