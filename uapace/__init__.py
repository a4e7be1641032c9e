"""uapace: user-acquisition performance analysis on Spark.

From exports of advertising spend, acquired devices and revenue, and from monthly plan
sheets, uapace computes month-to-date ROI and attainment against plan, day-over-day
change, channel and region mix, weekly targets, seasonal month-end forecasts and pacing,
for many accounts in one Spark job.
"""

__version__ = "0.1.0"
