"""Search, estimation and machine learning models, as opposed to plain aggregations.

All processing of shops and sales lines runs in Spark. Only model parameters are collected to the driver, and
their number depends on the calendar or the model, never on the size of the shop network.
"""
