"""Edition assembly: shared inputs, the daily, weekly and monthly result tables."""
