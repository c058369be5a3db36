"""DataFrame-to-DataFrame transformations; none of them starts a Spark job."""
