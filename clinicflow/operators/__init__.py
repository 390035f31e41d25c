"""DataFrame operators over a ``ClinicTables`` bundle."""
