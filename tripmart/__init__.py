"""tripmart: a Spark pipeline for shared-bike trip data.

Monthly zipped CSV extracts are landed as Parquet into a raw table
partitioned by load month, cleaned and deduplicated, and maintained as a star
schema of stations, locations and trips, with rider and map reports,
blank-station profiling and declared data checks on top.
"""
