"""Reference implementations of the jobs as plain Python loops, sharing no code with the library.

A function named after a job returns that job's expected rows as tuples in column order.
"""
