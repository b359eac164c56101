"""wareflow: retail and logistics warehouse jobs on Spark DataFrames.

Raw shop and carrier feeds go in; dimensions, facts, daily and trailing
summaries and reports come out.  Every job is a lazy DataFrame plan that
Catalyst optimises; nothing is collected to the driver.
"""

__version__ = "0.1.0"
