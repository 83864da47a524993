"""In-memory Derby database for tests, embedded in the Spark driver JVM."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def create(spark: SparkSession, *statements: str) -> str:
    """Create a database, execute the SQL statements and return its JDBC URL."""
    spark._jvm.System.setProperty("derby.stream.error.field", "java.lang.System.err")
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        for statement in statements:
            connection.createStatement().execute(statement)
    return url
