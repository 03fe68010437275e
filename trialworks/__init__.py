"""trialworks: cleaning, checking and reporting on registry and penalty exports with Spark.

Modules:

* :mod:`trialworks.sources` - raw line tables, text files and zip deliveries as DataFrames;
* :mod:`trialworks.functions` - column expressions for the registers' text, dates and numbers;
* :mod:`trialworks.operators` - reusable relational, counting, quality and graph operators;
* :mod:`trialworks.plans` - the cleaning jobs and the reports built from them;
* :mod:`trialworks.streaming` - the same cleaning and reports as restartable streams.
"""

__version__ = "0.1.0"
