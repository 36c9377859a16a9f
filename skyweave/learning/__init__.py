"""Models that impute missing values or flag anomalies.

Labelled rows whose ID is divisible by five are held out of training and also scored, so that prediction quality can
be evaluated on every run.
"""
