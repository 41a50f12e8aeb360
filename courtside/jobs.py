"""Runnable jobs: each takes a SparkSession and the folder of input tables.

These are the entry points a scheduler calls.  Each reads the tables it needs
with fixed schemas, runs one report or rebuild, writes any stored table it
owns under the session's store folder (see :mod:`courtside.session`) and
returns the resulting DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import aliases as A
from courtside.operators.gamelog import current_log
from courtside.plans import as_known as K
from courtside.plans import bracket_odds as O
from courtside.plans import brackets as B
from courtside.plans import crosscheck as X
from courtside.plans import evaluation as E
from courtside.plans import gamelog as G
from courtside.plans import name_help as N
from courtside.plans import ratings as R
from courtside.plans import training as TR
from courtside.plans import variants as V
from courtside.plans import record_match as M
from courtside.plans import title_odds as TO
from courtside.plans.power import power_ratings as rate_by_margin
from courtside.session import cut_lineage, store_root
from courtside.sources.fetch import fetch_from_archive, page_manifest
from courtside.sources.changes import upsert_latest
from courtside.sources.store import overwrite_partitions, replace_table, table_dir, table_exists
from courtside.sources.tables import GAME_LOG, conform, load
from courtside.streaming.game_log import LATEST, current_table
from courtside.streaming.pages import current_tables, merge_pages


def _t(spark: SparkSession, d: str, *names: str) -> list[DataFrame]:
    """Input tables by name; ``rating_pages`` comes parsed once and checkpointed."""
    return [R.prepared_pages(load(spark, d, n)) if n == "rating_pages" else load(spark, d, n) for n in names]


# ---------------------------------------------------------------- ratings pages

def _pages_of(spark: SparkSession, d: str, source: str) -> DataFrame:
    """One publisher's pages, parsed once; the other's are never read."""
    return R.prepared_pages(load(spark, d, "rating_pages").where(F.col("source") == source))


def ratings_a(spark: SparkSession, d: str) -> DataFrame:
    return R.ingest_ratings_a(_pages_of(spark, d, "A"), load(spark, d, "name_aliases"))


def ratings_b(spark: SparkSession, d: str) -> DataFrame:
    return R.ingest_ratings_b(_pages_of(spark, d, "B"), load(spark, d, "name_aliases"))


def ingest_ratings_a(spark: SparkSession, d: str) -> DataFrame:
    """Typed source A ratings, stored partitioned by season (replaces the table)."""
    return replace_table(ratings_a(spark, d), store_root(spark, d), "ratings_a", ["season"])


def ingest_ratings_b(spark: SparkSession, d: str) -> DataFrame:
    """Typed source B ratings, stored partitioned by season (replaces the table)."""
    return replace_table(ratings_b(spark, d), store_root(spark, d), "ratings_b", ["season"])


def quarantine_malformed_pages(spark: SparkSession, d: str) -> DataFrame:
    """Unusable pages with reasons; written as the quarantine table."""
    (pages,) = _t(spark, d, "rating_pages")
    return replace_table(R.quarantine_malformed_pages(pages), store_root(spark, d), "quarantine")


def latest_page_per_source_season(spark, d):
    (pages,) = _t(spark, d, "rating_pages")
    return R.latest_page_per_source_season(pages)


def page_text_nodes(spark, d):
    pages = load(spark, d, "rating_pages")
    return R.page_text_nodes(pages)


def source_a_records(spark, d):
    (pages,) = _t(spark, d, "rating_pages")
    return R.source_a_records(pages)


def source_b_records(spark, d):
    (pages,) = _t(spark, d, "rating_pages")
    return R.source_b_records(pages)


def canonicalize_names(spark, d):
    pages, aliases = _t(spark, d, "rating_pages", "name_aliases")
    return R.canonicalize_names(pages, aliases)


def alias_conflicts(spark, d):
    (aliases,) = _t(spark, d, "name_aliases")
    return A.alias_conflicts(aliases)


def alias_chains(spark, d):
    (aliases,) = _t(spark, d, "name_aliases")
    return A.alias_chains(aliases)


def infer_numeric_columns(spark, d):
    (pages,) = _t(spark, d, "rating_pages")
    return R.infer_numeric_columns(pages)


def expected_page_manifest(spark, d):
    pages, log = _t(spark, d, "rating_pages", "game_log")
    return R.expected_page_manifest(pages, log)


def duplicate_team_seasons(spark, d):
    pages, aliases = _t(spark, d, "rating_pages", "name_aliases")
    return R.duplicate_team_seasons(pages, aliases)


def page_revisions(spark, d):
    (pages,) = _t(spark, d, "rating_pages")
    return R.page_revisions(pages)


# ---------------------------------------------------------------- game log reports

def _log(spark, d):
    return load(spark, d, "game_log")


def contest_keys(spark, d):
    return G.contest_keys(_log(spark, d))


def dedupe_mirrored_games(spark, d):
    return G.dedupe_mirrored_games(_log(spark, d))


def season_standings(spark, d):
    return G.season_standings(_log(spark, d))


def strength_of_schedule(spark, d):
    return G.strength_of_schedule(_log(spark, d))


def seed_matchup_win_rates(spark, d):
    return G.seed_matchup_win_rates(_log(spark, d))


def upsets_by_round(spark, d):
    return G.upsets_by_round(_log(spark, d))


def favorite_win_rate_by_gap(spark, d):
    return G.favorite_win_rate_by_gap(_log(spark, d))


def head_to_head_history(spark, d):
    return G.head_to_head_history(_log(spark, d))


def team_bracket_history(spark, d):
    log, entrants = _t(spark, d, "game_log", "entrants")
    return G.team_bracket_history(log, entrants)


def site_margin(spark, d):
    return G.site_margin(_log(spark, d))


def game_log_profile(spark, d):
    return G.game_log_profile(_log(spark, d))


def late_recorded_games(spark, d):
    return G.late_recorded_games(_log(spark, d))


def name_variants(spark, d):
    return G.name_variants(_log(spark, d))


def mirror_mismatches(spark, d):
    return G.mirror_mismatches(_log(spark, d))


def approx_distinct_opponents(spark, d):
    return G.approx_distinct_opponents(_log(spark, d))


def approx_margin_percentiles(spark, d):
    return G.approx_margin_percentiles(_log(spark, d))


def approx_top_names(spark, d):
    return G.approx_top_names(_log(spark, d))


# ---------------------------------------------------------------- brackets

def _ratings(spark, d):
    """Both ratings tables, materialised once per job.

    Ratings grow with teams and seasons, not with games.  Written out, their
    true size is known to the planner, which broadcasts them into joins
    only when under ``spark.sql.autoBroadcastJoinThreshold`` and sort-merge
    joins them otherwise.
    """
    pages, aliases = _t(spark, d, "rating_pages", "name_aliases")
    return cut_lineage(R.ingest_ratings_a(pages, aliases)), cut_lineage(R.ingest_ratings_b(pages, aliases))


def _bracket_inputs(spark, d):
    matchups, entrants = _t(spark, d, "bracket_matchups", "entrants")
    ra, rb = _ratings(spark, d)
    return matchups, entrants, ra, rb


def matchup_features(spark, d):
    return B.matchup_features(*_bracket_inputs(spark, d))


def score_round_one(spark, d):
    return B.score_round_one(*_bracket_inputs(spark, d))


def advance_round(spark, d):
    return B.advance_round(*_bracket_inputs(spark, d))


def resolve_brackets(spark, d, weights=None, intercept=None, store: bool = True):
    """Resolve every bracket; stores results (ordered) and the unresolved list."""
    results, unresolved = B.resolve(*_bracket_inputs(spark, d), weights, intercept)
    ordered = results.orderBy(*B.BRACKET, "round_no", "matchup_id").select(*B.RESULT_COLUMNS)
    if not store:
        return ordered
    root = store_root(spark, d)
    replace_table(unresolved, root, "unresolved_brackets")
    return replace_table(ordered, root, "bracket_results")


def bracket_champions(spark, d):
    results, _ = B.resolve(*_bracket_inputs(spark, d))
    return B.bracket_champions(results)


def describe_bracket_results(spark, d):
    results, _ = B.resolve(*_bracket_inputs(spark, d))
    return B.describe_bracket_results(results)


# ---------------------------------------------------------------- training table and model



def model_games(spark, d, match_records: bool = False) -> DataFrame:
    """The training table; with ``match_records``, teams matched by their won-lost records count as aliases."""
    ra, rb = _ratings(spark, d)
    log = _log(spark, d)
    if match_records:
        matches = cut_lineage(M.match_names_by_record(log, ra, rb))
        ra, rb = M.with_matched_names(ra, matches, "A"), M.with_matched_names(rb, matches, "B")
    return TR.build_model_games(log, ra, rb)


def build_model_games(spark, d, match_records: bool = False):
    """Training table of past bracket games; replaces the stored table."""
    return replace_table(model_games(spark, d, match_records), store_root(spark, d), "model_games", ["season"])


def audit_unmatched_names(spark, d):
    ra, rb = _ratings(spark, d)
    return TR.audit_unmatched_names(_log(spark, d), ra, rb)


def audit_summary(spark, d):
    ra, rb = _ratings(spark, d)
    log = _log(spark, d)
    return TR.audit_summary(TR.build_model_games(log, ra, rb), TR.audit_unmatched_names(log, ra, rb))


def target_season(spark, d) -> int:
    """Default target season: the largest season with a bracket."""
    return load(spark, d, "bracket_matchups").agg(F.max("season")).first()[0]


def model_rows(spark, d, target: int | None = None) -> DataFrame:
    t = target_season(spark, d) if target is None else target
    return TR.training_rows(model_games(spark, d), t)


def split_train_test(spark, d):
    return model_rows(spark, d).select(*TR.KEY, "is_train")


def _fit(spark, d, target=None):
    rows = model_rows(spark, d, target).cache()
    return rows, TR.fit_win_model(rows)


def train_win_model(spark, d):
    """Cross-validated win model; the weights are persisted as a table."""
    rows, sel = _fit(spark, d)
    rows.unpersist()
    return replace_table(TR.weights_frame(spark, sel), store_root(spark, d), "model_weights")


def model_weight_stability(spark, d):
    """Fitted weights against the chosen C's fold fits, per feature."""
    rows, sel = _fit(spark, d)
    return E.model_weight_stability(spark, sel)


def cv_grid_scores(spark, d):
    rows, sel = _fit(spark, d)
    rows.unpersist()
    return E.cv_grid_scores(spark, sel)


def rank_coefficients(spark, d):
    rows, sel = _fit(spark, d)
    rows.unpersist()
    return E.rank_coefficients(spark, sel)


def holdout_report(spark, d):
    rows, sel = _fit(spark, d)
    return E.classification_report(E.scored(rows.where(~F.col("is_train")), sel))


def holdout_scores(spark, d):
    rows, sel = _fit(spark, d)
    return E.probability_scores(E.scored(rows.where(~F.col("is_train")), sel))


def calibration_table(spark, d):
    rows, sel = _fit(spark, d)
    return E.calibration_table(E.scored(rows.where(~F.col("is_train")), sel))


def feature_ablation(spark, d):
    rows = model_rows(spark, d).cache()
    return E.feature_ablation(rows)


def rolling_season_backtest(spark, d):
    rows = TR.training_rows(model_games(spark, d), None).cache()
    return E.rolling_season_backtest(rows)


def backtest_as_known(spark, d):
    """The season backtest with what was known at the time, next to the one with hindsight."""
    pages, aliases = _t(spark, d, "rating_pages", "name_aliases")
    return K.backtest_as_known(_log(spark, d), pages, aliases)


def bracket_pick_diff(spark, d, target: int | None = None):
    """First-round picks of the target season that change between the fixed prior weights and a model fitted on the seasons before."""
    t = target_season(spark, d) if target is None else target
    rows, sel = _fit(spark, d, t)
    weights, intercept = TR.model_dict(sel)
    matchups, *others = _bracket_inputs(spark, d)
    out = B.pick_diff(matchups.where(F.col("season") == t), *others, B.DEFAULT_WEIGHTS, B.DEFAULT_INTERCEPT, weights, intercept)
    return out.withColumnsRenamed({"p_a": "p_prior", "p_b": "p_model", "pick_a": "pick_prior", "pick_b": "pick_model"})


def predict_target_brackets(spark, d, target: int | None = None):
    """Train on seasons before the target, resolve the target season's brackets, store them."""
    t = target_season(spark, d) if target is None else target
    rows, sel = _fit(spark, d, t)
    weights, intercept = TR.model_dict(sel)
    matchups, entrants, ra, rb = _bracket_inputs(spark, d)
    matchups = matchups.where(F.col("season") == t)
    results, unresolved = B.resolve(matchups, entrants, ra, rb, weights, intercept)
    root = store_root(spark, d)
    replace_table(unresolved, root, "unresolved_target_brackets")
    ordered = results.orderBy(*B.BRACKET, "round_no", "matchup_id").select(
        "division", "season", "round_name", "matchup_id", "team", "opponent", "p", "winner", "winner_p")
    return replace_table(ordered, root, "target_predictions")


# ---------------------------------------------------------------- cross checks



def rating_leakage_check(spark, d):
    pages, log = _t(spark, d, "rating_pages", "game_log")
    return X.rating_leakage_check(R.latest_page_per_source_season(pages), log)


def bracket_shape_check(spark, d):
    matchups, entrants = _t(spark, d, "bracket_matchups", "entrants")
    return X.bracket_shape_check(matchups, entrants)


def record_reconciliation(spark, d):
    ra, _ = _ratings(spark, d)
    return X.record_reconciliation(ra, _log(spark, d))


def entrant_consistency(spark, d):
    entrants, matchups, log = _t(spark, d, "entrants", "bracket_matchups", "game_log")
    return X.entrant_consistency(entrants, matchups, log)


def conference_strength(spark, d):
    ra, _ = _ratings(spark, d)
    return X.conference_strength(ra, load(spark, d, "entrants"))


def source_rank_agreement(spark, d):
    ra, rb = _ratings(spark, d)
    return X.source_rank_agreement(ra, rb)


def team_season_panel(spark, d):
    ra, rb = _ratings(spark, d)
    return X.team_season_panel(ra, rb, G.season_standings(_log(spark, d)), load(spark, d, "entrants"))


def rating_drift_by_season(spark, d):
    ra, rb = _ratings(spark, d)
    return X.rating_drift_by_season(ra, rb)


def approx_rating_quantiles(spark, d):
    ra, _ = _ratings(spark, d)
    return X.approx_rating_quantiles(ra)


def bracket_backtest(spark, d):
    picks = B.score_round_one(*_bracket_inputs(spark, d))
    return X.bracket_backtest(picks, _log(spark, d))


# ---------------------------------------------------------------- bracket odds



def round_reach_probabilities(spark, d):
    return O.round_reach_probabilities(*_bracket_inputs(spark, d))


def monte_carlo_bracket_odds(spark, d):
    return O.monte_carlo_bracket_odds(*_bracket_inputs(spark, d))


def best_pool_bracket(spark, d):
    """Every bracket filled in so that it earns the most points on average in a pool whose later rounds count more."""
    return O.best_pool_bracket(O.slot_win_probabilities(*_bracket_inputs(spark, d)))


def title_odds_by_day(spark, d):
    """Every entrant's chance of the title, as results replace the model's predictions day by day."""
    return TO.title_odds_by_day(_log(spark, d), *_bracket_inputs(spark, d))


# ---------------------------------------------------------------- names and ratings without pages

def power_ratings(spark, d):
    return rate_by_margin(_log(spark, d))


def alias_suggestions(spark, d):
    """The closest rated names for every name that the audit lists."""
    ra, rb = _ratings(spark, d)
    return N.alias_suggestions(TR.audit_unmatched_names(_log(spark, d), ra, rb), ra, rb)


def match_names_by_record(spark, d):
    """Unrated log names with the publishers' teams that have the same records."""
    return M.match_names_by_record(_log(spark, d), *_ratings(spark, d))


def name_rule_gain(spark, d):
    return N.name_rule_gain(_log(spark, d), *_ratings(spark, d))


# ---------------------------------------------------------------- other uses of the model

def replay_past_brackets(spark, d):
    """Hits per round of every past bracket, each played out with a model of earlier seasons; the predictions are stored."""
    matchups, entrants, ra, rb = _bracket_inputs(spark, d)
    log = _log(spark, d)
    rows = cut_lineage(TR.training_rows(TR.build_model_games(log, ra, rb), None))
    hits, played = V.replay_past_brackets(rows, current_log(log), matchups, entrants, ra, rb)
    replace_table(played.select(*B.RESULT_COLUMNS), store_root(spark, d), "replayed_brackets", ["season"])
    return hits


def upset_picks(spark, d, target: int | None = None):
    matchups, entrants, ra, rb = _bracket_inputs(spark, d)
    return V.upset_picks(TR.build_model_games(_log(spark, d), ra, rb), target_season(spark, d) if target is None else target, matchups, entrants, ra, rb)


def upset_oversampling(spark, d):
    return V.upset_oversampling(model_rows(spark, d))


# ---------------------------------------------------------------- maintained tables

def incremental_model_games(spark, d, root: str | None = None):
    """Add training-table seasons not stored yet; stored seasons are never touched.

    Each new season is written with dynamic partition overwrite, which
    commits whole partitions at job end, so a run stopped midway leaves no
    half season, and a rerun rewrites only what is still missing.
    """
    root = root or store_root(spark, d)
    name = "model_games_incremental"
    cols = ["season", "game_date", "winner", "rows_in_key", "entry_id", "team", "opponent", "wins"]
    log = _log(spark, d)
    present = TR.bracket_games(log).select("season").distinct()
    if table_exists(spark, root, name):
        stored = spark.read.parquet(table_dir(root, name)).select("season").distinct()
        todo = [r[0] for r in present.join(stored, "season", "left_anti").collect()]
    else:
        todo = [r[0] for r in present.collect()]
    if todo:
        ra, rb = _ratings(spark, d)
        # seasons are chosen after each entry's latest recording, which may have moved it to another season
        new = TR.build_model_games(log, ra, rb).where(F.col("season").isin(todo))
        # keep one row per contest key, as the training table has it
        new = new.dropDuplicates(["season", "game_date", "winner"])
        overwrite_partitions(new, root, name, ["season"])
    stored = spark.read.parquet(table_dir(root, name))
    return stored.select(*[stored[c] for c in cols])


def refresh_all(spark, d):
    """Rebuild every stored table from scratch: ratings, then games, then the model.

    Each step replaces its own table (a rerun after a stop rewrites whole
    tables, never appends to half-written ones).  Missing inputs stop the job
    with a :class:`courtside.sources.tables.MissingInputError` before anything
    is written.
    """
    for n in ("game_log", "rating_pages", "name_aliases", "entrants", "bracket_matchups"):
        load(spark, d, n)
    root = store_root(spark, d)
    pages, aliases = _t(spark, d, "rating_pages", "name_aliases")
    log = _log(spark, d)
    counts = []
    ra = replace_table(R.ingest_ratings_a(pages, aliases), root, "ratings_a", ["season"])
    counts.append(("ingest_ratings_a", ra.count()))
    rb = replace_table(R.ingest_ratings_b(pages, aliases), root, "ratings_b", ["season"])
    counts.append(("ingest_ratings_b", rb.count()))
    q = replace_table(R.quarantine_malformed_pages(pages), root, "quarantine")
    counts.append(("quarantine_malformed_pages", q.count()))
    mg = replace_table(TR.build_model_games(log, ra, rb), root, "model_games", ["season"])
    counts.append(("build_model_games", mg.count()))
    un = replace_table(TR.audit_unmatched_names(log, ra, rb), root, "unmatched_names")
    counts.append(("audit_unmatched_names", un.count()))
    summ = replace_table(TR.audit_summary(mg, un), root, "audit_summary")
    counts.append(("audit_summary", summ.count()))
    rows = TR.training_rows(mg, target_season(spark, d)).cache()
    sel = TR.fit_win_model(rows)
    rows.unpersist()
    w = replace_table(TR.weights_frame(spark, sel), root, "model_weights")
    counts.append(("train_win_model", w.count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def upsert_game_log(spark, batches: list[DataFrame], table: str) -> DataFrame:
    """Merge log batches, in order, into the maintained current-log table."""
    for b in batches:
        upsert_latest(conform(b, GAME_LOG), table, *LATEST)
    return current_table(spark, table)


def upsert_team_ratings(spark, batches: list[DataFrame], aliases: DataFrame, root: str) -> DataFrame:
    """Merge batches of source A pages into the maintained ratings A table."""
    for b in batches:
        merge_pages(b, aliases, root, sources=("A",))
    return current_tables(spark, root)["A"]




def fetch_rating_pages(spark, d, first: int = 2003):
    """Expected pages for the log's divisions, resolved against the saved fetches.

    Stored as the raw pages table, partitioned by season.  With network
    access, ``courtside.sources.fetch.fetch_pages(manifest, http_fetcher())``
    takes the archive's place.
    """
    log = _log(spark, d)
    manifest = page_manifest(log.select("division").distinct(), first, log.select(F.max("season")).scalar())
    pages = fetch_from_archive(manifest, load(spark, d, "rating_pages"))
    return replace_table(pages, store_root(spark, d), "raw_pages", ["season"])
