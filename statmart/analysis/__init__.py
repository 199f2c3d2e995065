"""Analysis jobs over the raw tables and marts: data profiles, audits and regional statistics.

Jobs that only read from `warehouse` use the marts stored there and derive any other tables
from `source`.
"""
