"""Column expressions: text cleaning, report time parsing, stable ids, US state names and
document matching. All are built-in Spark functions, so they compile into generated code."""
