"""DataFrame -> DataFrame operators; every one is a declarative Spark plan."""
