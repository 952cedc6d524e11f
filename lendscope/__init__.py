"""lendscope: credit-risk analytics for loan portfolios on Apache Spark.

The library profiles and cleans a portfolio table with a binary outcome, ranks
attributes by their relation to default, fits logistic-regression and
random-forest models with preprocessing learned from training rows only,
evaluates production decisions, scores applicants, segments borrowers and keeps
current views of versioned records, in batch and in Structured Streaming.

Sub-packages:

* ``functions``  -- column expressions (null handling, bands, rounding).
* ``operators``  -- DataFrame-in / DataFrame-out building blocks.
* ``sources``    -- table readers, the landing-zone CSV reader and the CSV sink.
* ``plans``      -- end-to-end jobs over the portfolio tables.
* ``streaming``  -- streaming jobs that survive restarts.
"""

__version__ = "0.1.0"
