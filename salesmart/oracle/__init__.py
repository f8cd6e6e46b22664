"""Reference SQL that states what the queries return, used by the tests."""
