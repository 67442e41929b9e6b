"""DataFrame -> DataFrame operators of the exam bank."""
