"""Format conversations into training windows using only Spark SQL expressions."""
