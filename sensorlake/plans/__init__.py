"""Jobs: the bronze, silver and gold layers, the analytical queries, dashboard data,
quality checks and maintenance. Each job is a function of DataFrames (or paths) that
returns a DataFrame; writers live at the edges."""
