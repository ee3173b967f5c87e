"""caseledger: Spark jobs for residency surgery logbooks.

Residency programs keep a roster of residents and a form-response log of the
surgeries each resident took part in.  This package turns those two tables into
the monthly activity report (year-to-date and monthly counts, cohort averages,
running totals, participation shares and zero-filled cross-tabs), plus the data
curation, quality, streaming and analytics jobs that keep the report honest.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
