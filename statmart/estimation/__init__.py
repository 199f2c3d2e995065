"""Fitted models: small-area estimates, a municipal typology, imputation and forecasts.

Fitted parameters are stored as plain tables in the `model` schema so that they can be queried and audited.
"""
