"""adreach: ad-reach analytics on Spark.

Ingests political-ad records (API pages, an append-only ad log, loosely typed
CSV exports), turns them into a clean modelling table with a repeatable
train / validation / test split, joins advertiser totals, builds TF-IDF and
hand-made text features, fits linear and boosted-tree regressors of log reach,
and compares experiment runs by Spearman correlation and RMSE.

Layout:

* ``adreach.functions``  - ``Column -> Column`` scalar rules (cleaning, parsing).
* ``adreach.sources``    - readers and writers (Parquet, CSV, JSON lines, run records).
* ``adreach.operators``  - ``DataFrame -> DataFrame`` relational steps.
* ``adreach.features``   - TF-IDF vocabulary, weights, feature assembly, SVD.
* ``adreach.models``     - baselines and Spark ML regressors with matched penalties.
* ``adreach.plans``      - end-to-end jobs, one callable per job taking ``(spark, data_dir)``.
* ``adreach.streaming``  - Structured Streaming ingest and conversion.
"""

__version__ = "0.1.0"
