"""Change control operators for tickets, plans, approvals, claims and outcome verification.

These operators only audit and transform recorded data. They can detect a replayed claim but cannot
prevent one, and they never call a directory or a ticket system.
"""
