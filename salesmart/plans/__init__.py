"""Jobs and reports: the batch load, data-quality reports and sales reports,
each a function from DataFrames (or a landing folder) to a DataFrame."""
