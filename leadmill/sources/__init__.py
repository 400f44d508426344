"""Registry readers for each stage: WebDAV share, archives, delimited files and parsed tables."""

from pyspark import cloudpickle

from leadmill.sources import file_tasks

cloudpickle.register_pickle_by_value(file_tasks)
