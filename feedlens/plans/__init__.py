"""Jobs a data team schedules, each a function of (spark, data_dir).

A job reads the logs of one data folder, runs its operators and returns a
DataFrame; jobs that publish (outbox, result tables, exports) write first and
return what they wrote.  Parameters default to the configured report run in
:mod:`feedlens.plans.config`.
"""
