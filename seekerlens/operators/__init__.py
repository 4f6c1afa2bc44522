"""Analyses implemented as DataFrame transformations.

An argument named `events` is always the output of `staging.stage_events`, and one named `users`
is the output of `users.user_summary`.
"""
