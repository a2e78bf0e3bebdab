"""riskloom: card-transaction risk analytics on Spark.

The package turns raw labelled card transactions into per-account behavioural
features, trains and compares fraud classifiers with MLlib, scores batches and
streams into risk levels, watches monitored features for drift with CUSUM and
decides when a retrained model should replace the active one.

Layout:

* ``sources``    readers and writers: the raw export, the transaction topic,
                 append-only logs and the model tables.
* ``functions``  column expressions shared by every job (rounding, risk levels,
                 hashing, JSON time parsing).
* ``operators``  DataFrame-to-DataFrame building blocks (enrichment, metrics,
                 CUSUM, scoring, preprocessing, windows).
* ``plans``      complete jobs that read named tables from a data folder and
                 return a DataFrame; each is one ``(spark, data_dir)`` call.
* ``streaming``  Structured Streaming versions of the scoring, drift, counter
                 and windowed-feature jobs.
"""

__version__ = "0.6.0"
