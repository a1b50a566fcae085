"""Writers: search indexes, topics and Avro files.

Each writer takes an explicit sink description.  The offline kinds write
folders of files that Spark can read back; the production kinds build the
connector options for a search cluster or a broker.  Connector jars are not
bundled: those paths are option builders around the standard writer calls.
"""
