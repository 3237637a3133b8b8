"""Record layout and naming convention for card files.

A delivery is a feed's files for one business date. Lines start with ``H`` (header), ``02`` (detail)
or ``T`` (trailer). Master feeds have one wrapped key in the header; transaction feeds have one per line.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import compact_date, parse_compact_date
from quayside.functions.paths import safe_join, segment, segment_value
from quayside.operators.ordering import number_rows
from quayside.sinks.parts import LINES, write_parts
from quayside.sources.fixed_width import Field, Layout
from quayside.sources.listing import list_files

DELIVERY_COLUMNS = ["feed", "pos_dt"]
FILE = [*DELIVERY_COLUMNS, "file_no"]
LINE_ID_COLUMNS = [*FILE, "line_no"]

CHARSET = "cp1252"
MASTER_FEEDS = "cardmst_"
TRANSACTION_FEEDS = "cardtxn_"
HEADER, DETAIL, TRAILER = b"H", b"02", b"T"

HEADER_KEY = Field("hsm_key", 66, 32)
LINE_KEY = Field("hsm_key", 1501, 32)
CARD_CIPHER = Field("card_cipher", 15, 32)
TRAILER_COUNT = Field("declared_count", 4, 15)
DETAIL_LAYOUT = Layout(
    (
        Field("account_no", 3, 12, "bigint"),
        Field("holder", 47, 30),
        Field("open_date", 77, 8, "date"),
        Field("amount", 85, 13, "decimal(15,2)"),
        Field("branch", 98, 4, "int"),
        Field("active", 102, 1, "boolean"),
    ),
    CHARSET,
    header_lines=1,
    footer_lines=1,
)

_FILE_NAME_PATTERN = r"(?s)\A(.*)_(\d{8})_(-?\d+)\.txt\z"


def starts_with(mark: bytes, line: Column | str = "raw_bytes") -> Column:
    return F.startswith(line, F.lit(mark))


def delivery_name() -> Column:
    return F.concat_ws("_", "feed", compact_date(F.col("pos_dt")))


def write_card_files(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write stored lines back to files named ``<feed>_<YYYYMMDD>_<file_no>.txt``.

    Returns the lines renumbered because of gaps, mapping ``line_no`` in the file to the original ``stored_no``.
    """
    file_name = F.concat(
        delivery_name(), F.lit("_"), F.col("file_no").cast("string"), F.lit(".txt")
    )
    numbered_df = number_rows(lines_df, FILE, ["line_no"], wide=True)
    write_parts(
        numbered_df,
        FILE,
        safe_join(output_dir, segment(file_name)),
        F.col("raw_bytes"),
        LINES,
    )
    return numbered_df.filter("_row_no <> line_no").selectExpr(
        *FILE, "_row_no AS line_no", "line_no AS stored_no"
    )


def find_card_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the card files in ``input_dir``, parsing ``feed``, ``pos_dt`` and ``file_no`` from their names."""
    feed, date_str, file_no = (
        F.regexp_extract("file_path", _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    files_df = list_files(spark, input_dir, recursive=False).filter(
        F.col("file_path").rlike(_FILE_NAME_PATTERN)
    )
    return files_df.withColumns(
        {
            "feed": segment_value(feed),
            "pos_dt": parse_compact_date(date_str),
            "file_no": file_no.try_cast("int"),
        }
    )
