"""Every job that has brute-force SQL beside it must return the same rows."""

from datetime import date
from pathlib import Path

import pytest

from tidemark.plans import archive_jobs, loading, lookups, reports

from .test_lookup import _duck

SQL_DIR = Path(__file__).resolve().parent.parent / "tidemark" / "plans"
JOBS = {}
for module in (lookups, reports, loading, archive_jobs):
    for name in dir(module):
        if (SQL_DIR / f"{name}.sql").exists():
            JOBS[name] = getattr(module, name)


def _norm(df):
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype(str)
    df = df.astype(object).where(df.notna(), None)
    rows = []
    for r in df.itertuples(index=False):
        rows.append(tuple(x.isoformat() if isinstance(x, date) else x for x in r))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    got = JOBS[name](spark, folder).toPandas()
    want = _duck(folder, (SQL_DIR / f"{name}.sql").read_text())[list(got.columns)]
    assert _norm(got) == _norm(want)
