-- Daily training series of forecast-mode accounts, cut at as_of.
SELECT * FROM training
