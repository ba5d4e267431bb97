"""Continuous forms of the checkout, webhook and fridge-unlock jobs.

They read the request log as a file stream and keep keyed state: each account's
checkouts, each fridge's queue, and the payments that name one order or
resident.  A row that arrives late, by any time, takes its place, and what it
changes is decided again (``timeline``).  Changed decisions are written per
micro-batch with a version; the last version holds.  State and progress live in
the output folder, so a restart neither loses nor repeats work, and once the
whole log has been consumed the result equals the batch job over the whole log.
"""
