"""civicspark: Spark DataFrame jobs for public-interest data.

Four families of analyses share one set of operators:

* ``plans.coverage``  - broadband service per serviceable location (flags, best speeds, providers)
* ``plans.epidemic``  - daily epidemic series (rates, rankings, running vaccination totals)
* ``plans.housing``   - property-sale clean-up (dates, addresses, recoding, duplicates)
* ``plans.filings``   - census-block filings reduced to dissolved provider footprints

Every analysis is a pure ``DataFrame -> DataFrame`` function plus a ``run_*(spark, root)`` job
that reads the raw tables from ``root`` with declared schemas.
"""

__version__ = "0.1.0"
