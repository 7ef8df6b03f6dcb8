"""Named queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that run a job write its outputs to scratch space. To keep the outputs, call the job in
`cohortwise.plans` or `cohortwise.streaming` with your own output directory.
"""
