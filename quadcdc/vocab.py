"""IRIs, topic names and reject reasons shared by the whole library.

Everything that names a graph, a predicate or a topic lives here so that a
deployment with other names only has to pass different parameters.
"""

from __future__ import annotations

# Namespaces used by the linked-data repository.
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD = "http://www.w3.org/2001/XMLSchema#"
DCTERMS = "http://purl.org/dc/terms/"
LDP = "http://www.w3.org/ns/ldp#"
RNS = "http://repo.example.org/ns#"

RDF_TYPE = RDF + "type"
XSD_STRING = XSD + "string"
XSD_DATETIME = XSD + "dateTime"
XSD_DATETIMESTAMP = XSD + "dateTimeStamp"
DCTERMS_MODIFIED = DCTERMS + "modified"
LDP_INBOX = LDP + "inbox"

# Named graphs: the two the change topics write, and the two that describe a resource.
PREFER_MEMBERSHIP = LDP + "PreferMembership"
PREFER_CONTAINMENT = LDP + "PreferContainment"
PREFER_SERVER_MANAGED = RNS + "PreferServerManaged"
PREFER_USER_MANAGED = RNS + "PreferUserManaged"
DESCRIPTION_GRAPHS = (PREFER_SERVER_MANAGED, PREFER_USER_MANAGED)

# Topics: four change flows and the refresh-request topic.
MEMBERSHIP_ADD = "membership-add"
MEMBERSHIP_DELETE = "membership-delete"
CONTAINMENT_ADD = "containment-add"
CONTAINMENT_DELETE = "containment-delete"
CACHE_REFRESH = "cache-refresh"
ALL_TOPICS = (MEMBERSHIP_ADD, MEMBERSHIP_DELETE, CONTAINMENT_ADD, CONTAINMENT_DELETE, CACHE_REFRESH)

# What each change topic does: (op, target graph).
CHANGE_TOPICS = {
    MEMBERSHIP_ADD: ("A", PREFER_MEMBERSHIP),
    MEMBERSHIP_DELETE: ("D", PREFER_MEMBERSHIP),
    CONTAINMENT_ADD: ("A", PREFER_CONTAINMENT),
    CONTAINMENT_DELETE: ("D", PREFER_CONTAINMENT),
}

# Keys of resources stored by this repository start with this prefix.
INTERNAL_PREFIX = "repo:"

# JSON-LD context of exported metadata documents.
METADATA_CONTEXT = "http://repo.example.org/ns/resource.jsonld"

# Reject reasons, in the order they are tested.
BAD_KEY = "bad_key"
UNKNOWN_PARTITION = "unknown_partition"
NULL_PAYLOAD = "null_payload"
MALFORMED_PAYLOAD = "malformed_payload"
UNKNOWN_RESOURCE = "unknown_resource"
REJECT_REASONS = (BAD_KEY, UNKNOWN_PARTITION, NULL_PAYLOAD, MALFORMED_PAYLOAD, UNKNOWN_RESOURCE)

# The seven columns that together identify a decoded quad.
QUAD_COLUMNS = ("subject", "predicate", "object", "object_kind", "datatype", "lang", "graph")
