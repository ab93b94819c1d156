"""CSV export and import in the project's file layout.

Files carry their own headers, which differ from the table columns, so
columns bind by position on import.  The two lookup files start with a
byte-order mark, written by prefixing the first header name with U+FEFF.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from switchboard import schema as S
from switchboard.functions.durations import hhmmss_text, hms_seconds

BOM = "\ufeff"


@dataclass(frozen=True)
class CsvFile:
    file: str                 # file (folder) name
    table: str                # table it holds
    columns: tuple            # table columns, in file order
    header: tuple             # header names, in file order
    bom: bool = False


def _calendar_cols():
    return tuple(c for c, _ in S.CONFORMED_COLUMNS[S.CALENDAR])


def _agent_cols():
    return tuple(c for c, _ in S.CONFORMED_COLUMNS[S.AGENTS])


# The nine files: names, headers and byte-order marks of the export.
CSV_FILES = (
    CsvFile("calendar.csv", S.CALENDAR, _calendar_cols(), _calendar_cols()),
    CsvFile("categories.csv", S.CATEGORY, ("idx", "category_name"), ("idx", "category"), True),
    CsvFile("accts.csv", S.ACCOUNT_STATES, ("idx", "status_type"), ("idx", "status"), True),
    CsvFile("agents.csv", S.AGENTS, _agent_cols(), _agent_cols()),
    CsvFile("attendance.csv", S.ATTENDANCES, ("date_idx", "emp_code", "lob", "attendance_status"),
            ("idx", "emp_code", "lob", "attendance_status")),
    CsvFile("wk_emails.csv", S.WK_EMAIL, ("date_idx", "emp_code", "catg_id", "rating"),
            ("idx", "emp_code", "catg_idx", "rating")),
    CsvFile("wk_calls.csv", S.WK_PHONE, ("date_idx", "emp_code", "catg_id", "aht", "rating"),
            ("idx", "emp_code", "catg_idx", "aht", "rating")),
    CsvFile("wk_chats.csv", S.WK_CHATS, ("date_idx", "emp_code", "catg_id", "aht", "rating"),
            ("idx", "emp_code", "catg_idx", "aht", "rating")),
    CsvFile("qa_score.csv", S.QA_SCORE, ("date_idx", "emp_code", "score1", "score2"),
            ("idx", "emp_code", "score_1", "score_2")),
)


def header_line(spec: CsvFile) -> str:
    return ",".join(spec.header)


def export_frame(df: DataFrame, spec: CsvFile) -> DataFrame:
    """The table's columns renamed to the file header; handling time as
    zero-padded HH:MM:SS (empty when it does not parse)."""
    cols = []
    for i, (col, name) in enumerate(zip(spec.columns, spec.header)):
        expr = hhmmss_text(hms_seconds(F.col(col))) if col == "aht" else F.col(col)
        alias = BOM + name if (spec.bom and i == 0) else name
        cols.append(expr.alias(alias))
    return df.select(*cols)


# Quotes are doubled and blanks at the edges of values kept, as in PostgreSQL's CSV format.
FORMAT = {"header": True, "encoding": "UTF-8", "escape": '"',
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


# What the reader gives for a quoted empty text, to tell it from NULL, which has no quotes.
EMPTY = "\0"


def write_csv(df: DataFrame, spec: CsvFile, folder: str) -> tuple[str, int]:
    """Write one file as a folder of UTF-8 part files with a header line.

    Returns the folder and the number of data lines written, counted by an
    observation during the write rather than by reading the files again.
    """
    target = f"{folder.rstrip('/')}/{spec.file}"
    written = Observation(f"csv-{spec.file}")
    frame = export_frame(df, spec).observe(written, F.count(F.lit(1)).alias("rows"))
    frame.write.mode("errorifexists").options(**FORMAT).csv(target)
    return target, int(written.get["rows"])


def read_csv(spark: SparkSession, path: str, spec: CsvFile) -> DataFrame:
    """Load one exported file by position into the table's columns; handling
    time is parsed back to whole seconds.  Agents from a file without account
    states are active."""
    raw = spark.read.options(**FORMAT, multiLine=True).option("emptyValue", EMPTY).csv(path)
    typed = dict(S.CONFORMED_COLUMNS[spec.table])
    cols = []
    for src, col in zip(raw.columns, spec.columns):
        value = F.when(F.col(f"`{src}`") == EMPTY, "").otherwise(F.col(f"`{src}`"))
        if col == "aht":
            cols.append(hms_seconds(value).alias(col))
        else:
            cols.append(value.try_cast(typed[col]).alias(col))
    if spec.table == S.AGENTS and len(raw.columns) < len(spec.columns):
        cols.append(F.lit(1).cast("bigint").alias("acct_status"))
    return raw.select(*cols)
