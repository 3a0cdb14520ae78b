"""One entry point per table or report: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``
(``scouts_brutos``, ``times_ids``, ``jogadores_2014`` .. ``jogadores_2017``).
Each job reads what it needs, builds a lazy plan and returns it; nothing is
collected to the driver. Jobs that write (exports, partitioned tables) write
under the session's shared checkpoint folder unless given an output path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.operators import materialize
from varzea.plans import cleaning, exports, fact, form, graphs, maintenance, market, picks, quality, repairs, reports, rosters, rounds, serving, sketches
from varzea.sources.workspace import work_dir
from varzea.sources import read_raw_inputs


# Cleaning


def clean_scouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, decoded, distinct per-round player statistics."""
    return cleaning.clean_scouts(read_raw_inputs(spark, data_dir).scouts)


def clean_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (club name, club id) pairs with the fixed name overrides."""
    return cleaning.clean_clubs(read_raw_inputs(spark, data_dir).clubs)


def clean_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four yearly rosters typed, tagged with their season and deduplicated."""
    return cleaning.clean_rosters(read_raw_inputs(spark, data_dir).rosters)


def sort_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean clubs numbered in club id order."""
    return cleaning.sort_clubs(clean_clubs(spark, data_dir))


def union_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four yearly rosters typed, tagged with their season and combined, repeats kept."""
    return cleaning.parse_rosters(read_raw_inputs(spark, data_dir).rosters)


def curated_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean clubs with the hand-kept club id corrections."""
    return cleaning.curated_clubs(clean_clubs(spark, data_dir))


# The fact and its joins


def _clean_inputs(spark: SparkSession, data_dir: str):
    raw = read_raw_inputs(spark, data_dir)
    return raw, cleaning.clean_clubs(raw.clubs), cleaning.clean_rosters(raw.rosters)


def player_round_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the deduplicated player-round fact, roster seasons not matched."""
    raw, clubs, rosters = _clean_inputs(spark, data_dir)
    return fact.build_fact(raw.scouts, clubs, rosters)


def season_correct_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player-round fact with roster rows matched on player and season."""
    raw, clubs, rosters = _clean_inputs(spark, data_dir)
    return fact.build_season_correct_fact(raw.scouts, clubs, rosters)


def fact_overcount_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows that exist only because roster seasons are not matched."""
    raw, clubs, rosters = _clean_inputs(spark, data_dir)
    return fact.overcount_rows(fact.build_fact(raw.scouts, clubs, rosters), rosters)


def join_club_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean scouts with their club name (inner join on club id)."""
    raw, clubs, _ = _clean_inputs(spark, data_dir)
    return fact.join_club_name(cleaning.clean_scouts(raw.scouts), clubs)


def join_roster_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club-named scouts with every roster position of the player, seasons ignored."""
    raw, clubs, rosters = _clean_inputs(spark, data_dir)
    with_club = fact.join_club_name(cleaning.clean_scouts(raw.scouts), clubs)
    return fact.join_roster_position(with_club, rosters)


def join_player_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster-positioned scouts left-joined to every roster nickname of the player."""
    raw, clubs, rosters = _clean_inputs(spark, data_dir)
    with_club = fact.join_club_name(cleaning.clean_scouts(raw.scouts), clubs)
    return fact.join_player_name(fact.join_roster_position(with_club, rosters), fact.player_names(rosters))


def player_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id_atleta, atleta) for every clean roster row."""
    return fact.player_names(clean_rosters(spark, data_dir))


def fact_fanout_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the undeduplicated fact join would produce, per season."""
    raw, clubs, rosters = _clean_inputs(spark, data_dir)
    return fact.fanout_by_season(cleaning.clean_scouts(raw.scouts), clubs, rosters)


# Round records and statistics


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounds.round_records(clean_scouts(spark, data_dir))


def player_round_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per player, season and round with numeric points."""
    return _records(spark, data_dir)


def round_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players and clubs active per season and round."""
    return rounds.round_participation(_records(spark, data_dir))


def price_change_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five largest price rises and falls per season and round."""
    return rounds.price_change_leaders(_records(spark, data_dir))


def points_per_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per unit of price for each player and season."""
    return rounds.points_per_price(_records(spark, data_dir))


def longest_scoring_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive scoring rounds per player and season."""
    return rounds.longest_scoring_streak(_records(spark, data_dir))


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and season totals of points and statistics."""
    return rounds.player_season_totals(_records(spark, data_dir))


def cumulative_points_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running point totals and means through each round."""
    return rounds.cumulative_points_by_round(_records(spark, data_dir))


def rolling_five_round_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean points over each player's last five played rounds."""
    return rounds.rolling_five_round_average(_records(spark, data_dir))


def points_rank_per_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players ranked by points within each season and round."""
    return rounds.points_rank_per_round(_records(spark, data_dir))


def top_scorers_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten goal scorers per season, ties included."""
    return rounds.top_scorers_per_season(rounds.player_season_totals(_records(spark, data_dir)))


def player_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of round points per player and season."""
    return rounds.player_consistency(_records(spark, data_dir))


def season_over_season_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in season points against the previous season played."""
    return rounds.season_over_season_change(rounds.player_season_totals(_records(spark, data_dir)))


def first_last_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last round per player and season, with missed rounds."""
    return rounds.first_last_round(_records(spark, data_dir))


def club_round_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and goals of each club's players per season and round."""
    return rounds.club_round_points(_records(spark, data_dir))


def club_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players, rounds, points and goals per club and season, with the club name."""
    return rounds.club_season_summary(_records(spark, data_dir), clean_clubs(spark, data_dir))


def discipline_by_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fouls and cards per club and season."""
    return rounds.discipline_by_club(_records(spark, data_dir))


def goalkeeper_clean_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goalkeeper clean sheets, saves and goals conceded per club and season."""
    return rounds.goalkeeper_clean_sheets(_records(spark, data_dir), clean_rosters(spark, data_dir))


def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of round points per season."""
    return rounds.approx_points_quantiles(_records(spark, data_dir))


def latest_scout_per_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean scouts keeping only the newest raw export of each player-round."""
    return cleaning.latest_scout_versions(read_raw_inputs(spark, data_dir).scouts)


# Roster history


def position_club_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rostered players per season, club and position."""
    return rosters.position_club_matrix(clean_rosters(spark, data_dir))


def player_nickname_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nickname validity ranges per player."""
    return rosters.player_nickname_history(clean_rosters(spark, data_dir))


def player_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-season positions of players whose position changed."""
    return rosters.player_position_history(clean_rosters(spark, data_dir))


def player_club_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club changes between consecutive roster seasons."""
    return rosters.player_club_moves(clean_rosters(spark, data_dir))


def club_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players moving between each pair of clubs per season."""
    return rosters.club_transfer_flows(rosters.player_club_moves(clean_rosters(spark, data_dir)))


def transfer_value_by_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money spent and received by each club in each season."""
    return market.transfer_value_by_club(player_club_moves(spark, data_dir), _records(spark, data_dir))


def player_round_availability(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Each player's latest status for a round beside whether the player scored.

    The share of scoring players for each status is written as Parquet to
    ``report_dir``, by default a new folder under the checkpoint root.
    """
    found = market.player_round_availability(read_raw_inputs(spark, data_dir).scouts, _records(spark, data_dir))
    market.status_reliability(found).write.mode("errorifexists").parquet(report_dir or work_dir(spark, "status-reliability"))
    return found


def next_round_points_forecast(spark: SparkSession, data_dir: str, season: int = 2018, report_dir: str | None = None) -> DataFrame:
    """Expected points of each player and round of ``season``, from earlier rounds.

    The forecast's error beside that of the overall median is written as Parquet
    to ``report_dir``, by default a new folder under the checkpoint root.
    """
    found, error = picks.next_round_points_forecast(_records(spark, data_dir), season)
    error.write.mode("errorifexists").parquet(report_dir or work_dir(spark, "forecast-error"))
    return found


def best_lineup_per_round(spark: SparkSession, data_dir: str, budget: float = 100.0) -> DataFrame:
    """The highest-scoring team that ``budget`` could buy in each round."""
    clean = clean_scouts(spark, data_dir)
    return picks.best_lineup_per_round(clean, rounds.round_records(clean), budget)


def price_known_at_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price a manager could see before each round, later corrections left out."""
    return market.price_known_at_round(read_raw_inputs(spark, data_dir).scouts)


def season_team_backtest(
    spark: SparkSession, data_dir: str, season: int = 2018, budget: float = 100.0, report_dir: str | None = None
) -> DataFrame:
    """A season played with the teams that the forecast picks.

    Each round's points beside those of the best possible team are written as
    Parquet to ``report_dir``, by default a new folder under the checkpoint root.
    """
    clean = clean_scouts(spark, data_dir)
    records = materialize(rounds.round_records(clean))
    forecasts, _ = picks.next_round_points_forecast(records, season)
    found = materialize(picks.season_team_backtest(clean, records, forecasts, price_known_at_round(spark, data_dir), budget))
    best = picks.best_lineup_per_round(clean, records.where(F.col("ano") == season), budget)
    beside = best.select("rodada", F.col("points").alias("best_points")).join(found.select("rodada", "points"), "rodada", "left")
    beside.write.mode("errorifexists").parquet(report_dir or work_dir(spark, "backtest-points"))
    return found


def best_value_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players of each season and position whom nobody beats on both price and points."""
    clean = clean_scouts(spark, data_dir)
    return market.best_value_players(clean, rounds.round_records(clean))


def form_changes(spark: SparkSession, data_dir: str, penalty: float = 100.0) -> DataFrame:
    """The rounds at which each player's scoring level changed."""
    return form.form_changes(_records(spark, data_dir), penalty)


def points_per_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many points each statistic earned in each season."""
    return form.points_per_statistic(_records(spark, data_dir))


def repaired_scout_ids(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Players and clubs found for scout rows that lack them.

    All raw scouts with the found ids filled in are written as Parquet to
    ``output_dir``, by default a new folder under the checkpoint root.
    """
    raw = read_raw_inputs(spark, data_dir)
    found = repairs.with_found_ids(raw.scouts, cleaning.clean_clubs(raw.clubs))
    repairs.repaired_scouts(found).write.mode("errorifexists").parquet(output_dir or work_dir(spark, "repaired-scouts"))
    return repairs.repaired_scout_ids(found)


def misspelled_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each nickname the more common one that it probably misspells."""
    return repairs.misspelled_player_names(clean_rosters(spark, data_dir))


def roster_season_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players joining, leaving or staying between roster seasons."""
    return rosters.roster_season_diff(clean_rosters(spark, data_dir))


def players_all_roster_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players present in every roster season."""
    return rosters.players_all_roster_seasons(clean_rosters(spark, data_dir))


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nickname spellings of one player that fold to the same text."""
    return rosters.name_variant_groups(clean_rosters(spark, data_dir))


# Data quality


def raw_header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each raw input carries every header its cleaning job needs."""
    return quality.raw_header_validation(spark, read_raw_inputs(spark, data_dir))


def unexpected_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw columns neither kept nor explicitly dropped."""
    return quality.unexpected_raw_columns(spark, read_raw_inputs(spark, data_dir))


def cast_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, NA markers, failures and fractions per raw numeric scout column."""
    return quality.cast_failure_profile(read_raw_inputs(spark, data_dir).scouts)


def position_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw position codes with their decoded labels and counts."""
    raw = read_raw_inputs(spark, data_dir)
    return quality.position_code_profile(raw.scouts, raw.rosters)


def club_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club ids with more than one clean name."""
    return quality.club_name_conflicts(clean_clubs(spark, data_dir))


def unknown_club_scouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean scout rows lost at the club join, per club id."""
    return quality.unknown_club_scouts(clean_scouts(spark, data_dir), clean_clubs(spark, data_dir))


def unknown_player_scouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scout player-seasons of players absent from every roster."""
    return quality.unknown_player_scouts(clean_scouts(spark, data_dir), clean_rosters(spark, data_dir))


def rostered_without_scouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster player-seasons without scout rows in that season."""
    return quality.rostered_without_scouts(clean_scouts(spark, data_dir), clean_rosters(spark, data_dir))


def conflicting_scout_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-rounds with conflicting clean versions."""
    return quality.conflicting_scout_keys(clean_scouts(spark, data_dir))


def scout_roster_position_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scout positions differing from same-season roster positions."""
    return quality.scout_roster_position_mismatch(clean_scouts(spark, data_dir), clean_rosters(spark, data_dir))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows in each raw input."""
    return quality.duplicate_row_report(read_raw_inputs(spark, data_dir))


def round_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record dates of each season's rounds."""
    return quality.round_calendar(read_raw_inputs(spark, data_dir).scouts)


def club_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match scores and predictions reported per club and round."""
    return quality.club_match_scores(read_raw_inputs(spark, data_dir).scouts)


def quarantine_scout_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clean_dir: str | None = None
) -> DataFrame:
    """Write unusable raw scout rows, unchanged, to a quarantine table and report them.

    The quarantine table (raw columns plus ``reasons``) is written as Parquet
    to ``output_dir``, and the accepted rows are cleaned and written to
    ``clean_dir``; by default both are new folders under the checkpoint root.
    """
    accepted, quarantined = quality.split_scouts(read_raw_inputs(spark, data_dir).scouts)
    cleaning.clean_scouts(accepted).write.mode("errorifexists").parquet(clean_dir or work_dir(spark, "accepted-scouts"))
    target = output_dir or work_dir(spark, "quarantine")
    quarantined.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("AtletaID", "Rodada", "ano", "reasons")


# Run reports


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after deduplication for every table."""
    return reports.row_count_audit(read_raw_inputs(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable first rows of each clean table as text."""
    raw, clubs, rosters_df = _clean_inputs(spark, data_dir)
    return reports.table_preview(
        {
            "scouts": cleaning.clean_scouts(raw.scouts),
            "clubs": clubs,
            "rosters": rosters_df,
            "fact": fact.build_fact(raw.scouts, clubs, rosters_df),
        }
    )


def fact_row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows numbered without gaps in a stated total order."""
    return reports.fact_row_ordinal(player_round_fact(spark, data_dir))


# Exports and stored tables


def _output(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir or work_dir(spark, name)


def export_fact(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the fact as ';'-separated text with an ordinal and return it as read back."""
    root = _output(spark, output_dir, "export-fact")
    exports.export_table(player_round_fact(spark, data_dir), root)
    return exports.read_export(spark, root, exports.schema.FACT_SCHEMA)


def export_clubs(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the clean clubs as ';'-separated text with an ordinal and return them as read back."""
    root = _output(spark, output_dir, "export-clubs")
    exports.export_table(clean_clubs(spark, data_dir), root)
    return exports.read_export(spark, root, exports.schema.CLUB_SCHEMA)


def export_rosters(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the combined roster as ';'-separated text with an ordinal and return it as read back."""
    root = _output(spark, output_dir, "export-rosters")
    exports.export_table(clean_rosters(spark, data_dir), root)
    return exports.read_export(spark, root, exports.schema.ROSTER_SCHEMA)


def full_export_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate the six raw inputs, then publish fact, clubs, rosters and the audit."""
    return exports.full_export(spark, read_raw_inputs(spark, data_dir), _output(spark, output_dir, "full-export"))


def fact_partitioned_write(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the fact partitioned by season and round; rows per written partition."""
    return maintenance.partitioned_write(player_round_fact(spark, data_dir), _output(spark, output_dir, "fact-partitioned"))


# Serving, graphs and sketches


def player_career_lookup(spark: SparkSession, data_dir: str, player_id: int | None = None) -> DataFrame:
    """One player's season-correct fact rows (default: the player with the most clean scout rows).

    The player filter reaches the scans and sits below the joins and the
    deduplication, so only that player's rows are shuffled.
    """
    raw = read_raw_inputs(spark, data_dir)
    if player_id is None:
        player_id = serving.busiest_player(cleaning.clean_scouts(raw.scouts))
    if player_id is None:
        return season_correct_fact(spark, data_dir).limit(0)
    return serving.player_career(raw, cleaning.clean_clubs(raw.clubs), player_id)


def stratified_fact_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random one-percent sample of fact rows, drawn independently per row."""
    return sketches.bernoulli_sample(player_round_fact(spark, data_dir))


def approx_players_by_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct players per club and season."""
    return sketches.approx_players_by_club(cleaning.parse_scouts(read_raw_inputs(spark, data_dir).scouts))


def approx_frequent_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw player ids holding at least one percent of the scout rows."""
    return sketches.frequent_ids(read_raw_inputs(spark, data_dir).scouts)


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player ids linked by equal folded nickname, club and season, transitively."""
    return graphs.player_identity_clusters(clean_rosters(spark, data_dir))


def merged_player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One career per person, whatever ids the person was registered under."""
    return graphs.merged_player_careers(_records(spark, data_dir), player_identity_clusters(spark, data_dir))


def club_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clubs ranked by a random-walk score on the transfer graph."""
    return graphs.transfer_rank(club_transfer_flows(spark, data_dir))


# Further reports


def club_form_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club points and goals per round with their last-five-rounds form."""
    return rounds.club_form_table(_records(spark, data_dir))


def player_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player price by round with round-to-round and running changes."""
    return rounds.player_value_trend(_records(spark, data_dir))


def round_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, clean and fact rows per season and round, with the rows lost at each join."""
    raw, clubs, rosters_df = _clean_inputs(spark, data_dir)
    return quality.round_reconciliation(raw.scouts, clubs, rosters_df, fact.build_fact(raw.scouts, clubs, rosters_df))


def season_club_position_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal and point totals of the season-correct fact with season, club and position subtotals."""
    return fact.season_club_position_rollup(season_correct_fact(spark, data_dir))
