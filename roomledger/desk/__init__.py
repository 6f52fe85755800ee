"""Jobs that apply the front desk's request log to the stored tables, a whole kind of request at a time.

Every job takes a session, a source and an optional target folder. Most return one row per request that they
handled: `request_number`, `reject` (null if accepted) and what the request made. See `posting` for what all
jobs guarantee.
"""
