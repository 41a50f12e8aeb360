"""Each job that has reference SQL beside it gives the same rows as DuckDB."""

from pathlib import Path

import duckdb
import pandas as pd
import pytest

import courtside.plans as plans
from courtside.plans import crosscheck as X
from courtside.plans import gamelog as G
from courtside.sources.tables import load

SQL_DIR = Path(plans.__file__).parent
TABLES = ["game_log", "rating_pages", "name_aliases", "entrants", "bracket_matchups"]


def _spark_job(spark, d, name):
    t = {n: load(spark, d, n) for n in TABLES}
    if name == "team_bracket_history":
        return G.team_bracket_history(t["game_log"], t["entrants"])
    if name == "entrant_consistency":
        return X.entrant_consistency(t["entrants"], t["bracket_matchups"], t["game_log"])
    if name == "bracket_shape_check":
        return X.bracket_shape_check(t["bracket_matchups"], t["entrants"])
    return getattr(G, name)(t["game_log"])


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None else str(v))
        else:
            try:
                out[c] = out[c].astype(float).round(9)
            except (TypeError, ValueError):
                out[c] = out[c].astype(str)
    out = out.astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
def test_matches_reference_sql(spark, data_dir, folder, name):
    d = f"{data_dir}/{folder}" if folder != "odd" else str(Path(data_dir) / "odd")
    if not Path(d).exists():
        pytest.skip(f"{d} absent")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    want = con.sql((SQL_DIR / f"{name}.sql").read_text()).df()
    got = _spark_job(spark, d, name).toPandas()
    assert _norm(got) .equals(_norm(want[list(got.columns)]))
