"""Every job and report as a function of a session and a folder of tables.

The folder is a store, or plain ``<table>.parquet`` files. It is only read: a job runs on a working
copy in the shared folder, which makes these functions trial runs of the jobs in ``plans`` and
``streaming``. Where SQL can state a result, ``sql/`` does, and the tests compare the two.
"""
