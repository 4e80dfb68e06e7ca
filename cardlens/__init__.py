"""cardlens: card-transaction analytics and fraud modelling on Spark.

Layers: ``sources`` (feed reading and stored tables), ``functions`` (column
expressions), ``operators`` (DataFrame -> DataFrame steps), ``ml`` (model
fitting and scoring), ``plans`` (whole jobs) and ``streaming`` (refresh as
files arrive).
"""

__version__ = "0.1.0"
