"""Time-use analysis of diaries with one column of minutes per activity."""
