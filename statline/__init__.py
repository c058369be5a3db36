"""statline: per-player, per-week sports statistics on Spark.

Raw feeds land as partitioned bronze tables, are cleaned into typed and
deduplicated silver tables, and are modelled into gold fact tables with
derived totals and rolling means. Quality checks, serving datasets,
analytics reports, refresh jobs and streaming jobs build on those layers.
"""

__version__ = "0.1.0"
