"""giftledger: Spark jobs that clean political-contribution filings, build a
star schema, and compute funding summaries, compliance flags and report
datasets."""

__version__ = "0.1.0"
