"""idlefunds: balance analytics by account inactivity, on Spark DataFrames.

Reads daily account-balance snapshots, the raw wallet ledger and the account
register, and reports how much money sits in accounts grouped by how long
they have been inactive, plus the ledger jobs that build and audit those
snapshots, batch and streaming.
"""
