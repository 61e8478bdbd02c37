"""Column expressions shared by the jobs: text cleaning, date keys, labels and casts."""
