"""tablefit: tabular supervised learning on Spark DataFrames.

The library takes raw, scraped tables (car adverts, hotel offers, salary
survey answers, tumour measurements, curve measurements and a log of
training runs) to cleaned tables, features, fitted models, held-out
metrics, a queryable run table and batch or streaming scores.

Layout:

* ``sources``   - readers with declared schemas, CSV and SQL scans, table writes.
* ``functions`` - column expressions: text parsers, keyed hash draws, metrics.
* ``operators`` - DataFrame operators: profiling, splits, features, models,
  nearest neighbours, the run table and scoring.
* ``plans``     - end-to-end jobs, one module per data domain.
* ``streaming`` - the incremental forms of the load, clean and scoring jobs.
"""

__version__ = "0.1.0"
