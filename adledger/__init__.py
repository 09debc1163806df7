"""A Spark library for the daily ledger of display-advertising delivery.

It lands delivery feeds, booking sheets, manual cost corrections and
third-party measurements; pads and enriches the day's feed; appends it to
the ledger under explicit overlap and gap policies; restates costs and
readings; and builds the daily export and project report.
"""
