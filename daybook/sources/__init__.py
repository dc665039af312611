"""Where data comes from and goes to: CSV extracts, Parquet tables, dated snapshots, keyed tables, report stores."""
