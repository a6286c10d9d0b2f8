"""fintally: household-finance analytics on Spark.

Cleans messy bank-statement exports, labels and classifies transactions,
reports spending, plans budgets from expense sheets and analyses investment
portfolios, for many accounts at once, as DataFrame jobs.
"""

__version__ = "0.1.0"
