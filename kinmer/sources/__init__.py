"""FASTA files: conversion to Parquet, assembly from lines, validation and export."""
