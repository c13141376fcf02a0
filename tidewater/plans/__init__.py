"""Jobs: each reads the stored tables from a folder, runs an operator or a
pipeline, and returns the result as a DataFrame.  Every job has the
signature ``job(spark, folder)``; parameters keep their documented
defaults and can be passed by keyword."""
