"""Parse raw records into envelopes, customer profiles, risk events and steps."""
