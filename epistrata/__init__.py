"""epistrata: disease-burden measurement over large patient cohorts on Apache Spark.

The library cleans and links primary-care extracts into one cohort table, computes
crude incidence and point prevalence with Poisson limits for any set of conditions,
calendar periods and breakdowns, standardises them by age and sex, compares each
subgroup with the Overall population, blanks small counts for publication and
derives Table 1 figures and chart-ready series.

Every operator is a function from DataFrame to DataFrame; reading and writing happen
only at the edges (``epistrata.sources``) and in the stage jobs (``epistrata.plans``).
"""

__version__ = "0.1.0"
