"""varzea: Spark jobs that turn raw fantasy-football exports into analysis tables.

Raw per-round player statistics ("scouts"), the club list and the yearly
rosters are cleaned, deduplicated and joined into a player-round fact table,
exported as delimited text, and analysed (season totals, rankings, roster
history, data-quality profiles). Everything runs as lazy DataFrame plans;
see :mod:`varzea.jobs` for one entry point per table or report.
"""

__version__ = "0.1.0"
