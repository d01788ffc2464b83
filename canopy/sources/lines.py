"""Delivered review TSV files: line numbering, header removal, field splitting.

Lines come either from a table with one row per line (``file_name``,
``line``), stored in file order, or straight from text files. Positions are
derived from storage order without a global sort: every Spark input split
keeps its rows in order, so a line's index within its file is the number of
lines of that file in earlier splits (a small per-split count table) plus its
rank inside its own split. No step gathers a whole file, however large, into
one task.

Validation rules: fields are the pieces between tabs with no quoting, taken by
position in the 15-field review layout. Empty fields at the end of a line don't
count, and a line with fewer than 14 fields is reported as ``too_few_fields``. The
star rating (field 7) and helpful votes (field 8) must read as integers. Fields past
the fifteenth are ignored. Empty lines are skipped, not reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.columns import parse_int, parse_long
from canopy.operators import features as feat

# Field positions in the 15-field review TSV layout (0-based).
REVIEW_ID, STAR_RATING, HELPFUL_VOTES, VINE, VERIFIED, BODY = 2, 7, 8, 10, 11, 13
FIELDS = [
    "marketplace", "customer_id", "review_id", "product_id", "product_parent", "product_title", "product_category",
    "star_rating", "helpful_votes", "total_votes", "vine", "verified_purchase", "review_headline", "review_body",
    "review_date",
]
NUMBER_FIELDS = ("customer_id", "product_parent")
# Fewest fields of a whole line: all up to the body.
MIN_FIELDS = BODY + 1

# Reasons given to data lines that cannot be parsed.
TOO_FEW_FIELDS = "too_few_fields"


def number_lines(scan: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Add ``line_index``: the 0-based position of each row within its file.

    ``scan`` must come straight from a file read (``spark.read...``), so that
    Spark's ``_metadata`` columns give each row's input split. Order within a
    split is kept by ``monotonically_increasing_id``; splits are ordered by
    source file and start offset.
    """
    t = scan.select(
        "*",
        F.col("_metadata.file_path").alias("_src"),
        F.col("_metadata.file_block_start").alias("_blk"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    in_split = Window.partitionBy(file_col, "_src", "_blk").orderBy("_seq")
    t = t.withColumn("_k", F.row_number().over(in_split) - 1)
    per_split = t.groupBy(file_col, "_src", "_blk").agg(F.count("*").alias("_cnt"))
    earlier = Window.partitionBy(file_col).orderBy("_src", "_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_split.select(
        file_col, "_src", "_blk", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_off")
    )
    out = t.join(offsets, [file_col, "_src", "_blk"])
    cols = [c for c in scan.columns]
    return out.select(*cols, (F.col("_off") + F.col("_k")).cast("long").alias("line_index"))


def row_index(lines: DataFrame) -> DataFrame:
    """(file_name, line_index, line) for every stored line."""
    return number_lines(lines).select("file_name", "line_index", "line")


def drop_header(indexed: DataFrame) -> DataFrame:
    """Drop the first stored line of each file, whatever it holds."""
    return indexed.filter(F.col("line_index") > 0)


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return (files with Windows line ends)."""
    return F.regexp_replace(line, "\r\\z", "")


def split_fields(line: Column) -> Column:
    """Pieces between tabs, all kept (empty and trailing ones too); no quoting."""
    return F.split(strip_cr(line), "\t", -1)


def scan_tsv(indexed: DataFrame) -> DataFrame:
    """(file_name, line_index, fields, n_fields) for every line, header included."""
    fields = split_fields(F.col("line"))
    return indexed.select(
        "file_name", "line_index", fields.alias("fields"), F.size(fields).cast("int").alias("n_fields")
    )


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def classify_lines(indexed: DataFrame) -> DataFrame:
    """Data lines (header dropped, empty lines skipped) with fields and ``_reason``."""
    body = drop_header(indexed).withColumn("line", strip_cr(F.col("line"))).filter(F.col("line") != "")
    filled = F.regexp_replace("line", "\t+\\z", "")
    t = body.withColumn("fields", F.split(filled, "\t", -1))
    reason = (
        F.when(F.size("fields") < MIN_FIELDS, F.lit(TOO_FEW_FIELDS))
        .when(parse_int(_field(STAR_RATING)).isNull(), F.lit(feat.BAD_STAR_RATING))
        .when(parse_int(_field(HELPFUL_VOTES)).isNull(), F.lit(feat.BAD_HELPFUL_VOTES))
    )
    return t.withColumn("_reason", reason)


def validate_review_lines(indexed: DataFrame) -> DataFrame:
    """Data lines that cannot be parsed: (file_name, line_index, reason, line)."""
    t = classify_lines(indexed).filter(F.col("_reason").isNotNull())
    return t.select("file_name", "line_index", F.col("_reason").alias("reason"), "line")


def parse_review_lines(indexed: DataFrame) -> DataFrame:
    """Feature rows of the good data lines, identified by file and line index."""
    t = classify_lines(indexed).filter(F.col("_reason").isNull())
    feats = feat.feature_exprs(
        _field(STAR_RATING),
        _field(HELPFUL_VOTES),
        _field(VINE),
        _field(VERIFIED),
        _field(BODY),
    )
    return t.select("file_name", "line_index", _field(REVIEW_ID).alias("review_id"), *feats)


def review_rows(indexed: DataFrame) -> DataFrame:
    """The good data lines as review rows: the 15 fields, then file_name and line_index.

    Fields are taken by position and left as written; a missing one is empty. The two
    numeric ids are null where they don't read as 64-bit integers.
    """
    good = classify_lines(indexed).filter(F.col("_reason").isNull())
    text = lambda i: F.coalesce(_field(i), F.lit(""))
    fields = [
        (parse_long(text(i)) if name in NUMBER_FIELDS else text(i)).alias(name) for i, name in enumerate(FIELDS)
    ]
    return good.select(*fields, "file_name", "line_index")


def relative_path_pattern(root: str) -> str:
    """Regex matching the ``root`` prefix of a scanned file path."""
    return "^" + _regex_quote(_strip_scheme(root).rstrip("/")) + "/"


def number_split_rows(t: DataFrame, base_pattern: str) -> DataFrame:
    """(file_name, line_index, line) from rows with ``line``, ``_src``, ``_blk``, ``_seq``.

    One file per source path; a line's index is the count of its file's lines
    in earlier splits plus its rank within its own split.
    """
    in_split = Window.partitionBy("_src", "_blk").orderBy("_seq")
    t = t.withColumn("_k", F.row_number().over(in_split) - 1)
    per_split = t.groupBy("_src", "_blk").agg(F.count("*").alias("_cnt"))
    earlier = Window.partitionBy("_src").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select(
        "_src", "_blk", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_off")
    )
    rel = F.regexp_replace(F.regexp_replace("_src", r"^file:(//)?", ""), base_pattern, "")
    return t.join(offsets, ["_src", "_blk"]).select(
        rel.alias("file_name"), (F.col("_off") + F.col("_k")).cast("long").alias("line_index"), "line"
    )


def index_text_files(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, line_index, line) for every line of every text file under ``root``.

    ``file_name`` is the path relative to ``root``; positions come from the
    input splits as in ``number_lines``.
    """
    scan = spark.read.option("recursiveFileLookup", "true").text(root)
    t = scan.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_src"),
        F.col("_metadata.file_block_start").alias("_blk"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    return number_split_rows(t, relative_path_pattern(root))


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in s)
