"""marketscout: find under-served local markets with Spark.

The library cleans business listings, turns income-bracket tax statistics into
postal-code demographic features, joins the two, segments postal codes with
k-means and ranks every postal-code profile for each business category group by
how closely it resembles the category's best places, how thin the existing
supply is and how many people live there.

Every step is a function from DataFrames to a DataFrame built on Spark SQL and
Spark ML, so Catalyst plans the whole chain and nothing is collected to the
driver except configuration-sized tables whose size is checked first.
"""

__version__ = "0.1.0"
