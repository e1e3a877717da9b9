"""Common ad hoc queries over the tables, each demonstrating one SQL idiom in Spark."""
