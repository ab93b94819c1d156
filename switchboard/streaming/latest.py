"""The state function of the contact stream.

State is kept per (department, contact bucket): a bucket holds the latest
delivery of up to ``BUCKET_SIZE`` consecutive contact ids.  Contact ids rise
with the contact's start time, so a bucket is touched only by the batches
that carry its contacts and their redeliveries, and each call handles a whole
bucket with vectorized pandas operations instead of one call per contact.

Spark ships this module to the Python workers by value, so executors need
no installed copy of the package to run it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

BUCKET_SIZE = 4096
COUNTS = ["contacts", "yes_rate", "no_rate", "rates"]
_FIELDS = ["contact_id", "received_us", "date_idx", "catg_id", "rating"]
_INT = "Int64"


def _frame(values: dict) -> pd.DataFrame:
    return pd.DataFrame({f: pd.array(values[f], dtype=_INT) for f in _FIELDS})


def _contributions(rows: pd.DataFrame, sign: int) -> pd.DataFrame:
    rating = rows["rating"]
    return pd.DataFrame({
        "date_idx": rows["date_idx"], "catg_id": rows["catg_id"],
        "contacts": sign,
        "yes_rate": sign * (rating == 0).fillna(False).astype("int64"),
        "no_rate": sign * (rating == 1).fillna(False).astype("int64"),
        "rates": sign * rating.notna().astype("int64"),
    })


def latest_delivery_changes(key: tuple, batches: Iterator[pd.DataFrame],
                            state: GroupState) -> Iterator[pd.DataFrame]:
    """Signed summary changes of one contact bucket for a batch's deliveries:
    a later delivery retracts the stored one and adds itself."""
    department = key[0]
    batch = pd.concat(list(batches), ignore_index=True)
    batch = _frame({f: batch[f] for f in _FIELDS})
    newest = batch.sort_values("received_us").drop_duplicates("contact_id", keep="last")
    if state.exists:
        stored = _frame(dict(zip(_FIELDS, state.get)))
    else:
        stored = _frame({f: [] for f in _FIELDS})
    merged = newest.merge(stored, on="contact_id", how="left", suffixes=("", "_old"))
    later = merged[merged["received_us_old"].isna()
                   | (merged["received_us"] > merged["received_us_old"])]
    if later.empty:
        return
    replaced = later[later["received_us_old"].notna()]
    old_rows = replaced[["date_idx_old", "catg_id_old", "rating_old"]].rename(
        columns=lambda c: c[:-4])
    changes = pd.concat([_contributions(old_rows, -1), _contributions(later, 1)], ignore_index=True)
    changes = (changes.groupby(["date_idx", "catg_id"], dropna=False, as_index=False)[COUNTS].sum())
    keep = stored[~stored["contact_id"].isin(later["contact_id"])]
    current = pd.concat([keep, later[_FIELDS]], ignore_index=True)
    state.update(tuple([None if pd.isna(v) else int(v) for v in current[f]] for f in _FIELDS))
    changes.insert(0, "department", department)
    yield changes[["department", "date_idx", "catg_id"] + COUNTS]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
