"""veil: de-identify tables with Spark.

Masks are plain Spark column expressions and DataFrame transformations, so
they compose into one optimized plan: suppress, blur, tokenize, scale,
bucket, generalize through an outline, substitute through lookups, replace
with means or group sums, microaggregate, permute, and make a table
k-anonymous by collapsing blocks or greedy clusters of similar rows.
"""

MARKER = "****"
