"""The labelled table that the tagger of personal data learns from.

One line a row; personal data is marked as ``{{kind:text}}``. All people, numbers and addresses are
made up for this table.
"""

LABELLED_LINES = r"""
Write to {{email:ana.lima@mail.example.org}} before Friday.
Our address is {{email:info@club.example}}, or call {{phone:+55 11 5550 0142}}.
Mail {{email:j_doe99@example.com}} {{phone:+1 (202) 555-0143}} for the start list.
Contact {{email:race-office@running.example.net}}.
Contact: <{{email:first.last@example.co}}>
{{email:kids.run22@school.example.edu}} {{ip:10.20.30.40}} was logged.
Send it to maria {{email:maria.47@mail3.example.com}} {{card:4539578763621486}} today.
You can reach {{email:paul [at] example [dot] org}} at any time.
Ask {{email:sofia (at) example (dot) com}} for the results.
Reports go to {{email:desk[at]example.com}} or to the {{email:results (at) example.net}} list.
Her mail {{email:li.wei{at}example.org}} is new.
The server {{ip:192.168.0.17}} did not answer.
Login from {{ip:203.0.113.9}}, then from {{ip:198.51.100.250}}.
{{ip:172.16.4.3}} {{email:ops.5@mail1.example.com}} {{phone:+1 (303) 555-0178}} were in the log.
Blocked {{ip:8.24.190.77}} {{card:5500005555555559}} after two tries.
Address {{ip:77.1.250.3}} {{ip:91.7.34.120}} and others.
Host {{ip:100.64.12.201}} {{phone:+1 (415) 555-0199}} {{card:4111111111111111}} wrote this.
The card {{card:4012888888881881}} was declined.
Paid with {{card:4916 3385 0608 2832}} on site.
Paid with {{card:6011-1111-1111-1117}}, thanks.
Number {{card:371449635398431}} is on file.
Charge {{card:5105105105105100}} {{ip:15.200.7.31}} once more.
Card {{card:4485040371536584}} {{email:pay.20@mail8.example.com}} and a receipt.
Cards {{card:4532015112830366}} {{card:4716059867935671}} are stolen.
Use {{card:4929123456781234}} {{phone:+1 (646) 555-0121}} for the deposit.
He read out {{card:4024 0071 1653 4285}} {{ip:20.30.4.5}} over the phone.
Call {{phone:+1 (212) 555-0107}} now.
Call {{phone:+1 (718) 555-0164}} {{card:4556737586899855}} now.
Call {{phone:+1 (305) 555-0111}} {{ip:62.14.201.8}} now.
Call {{phone:+1 (470) 555-0135}} {{email:tom.61@mail4.example.com}} now.
Call {{phone:+1 (917) 555-0190}} {{card:4485275742308327}} {{ip:44.55.66.77}} now.
Call {{phone:+1 (808) 555-0155}} {{ip:23.42.8.101}} {{card:4716461583322103}} now.
Phone {{phone:(617) 555-0126}} in the evening.
Phone {{phone:(503) 555-0149}}, please.
Phone {{phone:602-555-0133}} or {{phone:702.555.0170}} for a lift.
Ring {{phone:+44 20 7946 0018}} or {{phone:+49 30 901820}} from abroad.
Fax {{phone:+351 21 555 0100}}.
The number is {{phone:+5511955500177}}, day and night.
{{phone:+34 915 550 143}} is the club in Madrid.
Published on 2026-03-01 at 10:30 by the club.
On 01/03/2026 we ran 21.1 km in 1:45:30.
On 12.04.2026, 350 runners came, 20% more than in 2025.
Version 3.11.2 of the tool is out, 4.0 follows.
Licensed under CC BY-NC 4.0.
Licensed under the Apache License, Version 2.0.
Licensed under the GNU General Public License, version 3.
Copyright (c) 2024 The Authors. All rights reserved.
Prices go from R$ 1.299,00 to 2,450.75 in all.
It costs 89.90 or 120 with a shirt, 15 less for 2 people.
Order 4500123987 was sent on day 3.
Ticket 998877 and ticket 12345 are void.
See pages 12-15, section 3.2.1 and figure 7.
The book has ISBN 978-3-16-148410-0 and 320 pages.
token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" is the old one.
Commit 3f2a9c1 and commit 7be41d0 fix it.
password=5f4dcc3b5aa765d61d is not safe.
password=e99a18c428cb38d5f2 was changed by him.
The key AKIAEXAMPLE7Q2W3E4R is revoked.
The key AKIA2EXAMPLE9Z8Y7X6 is too.
Follow @runclub and @coach_7 for news.
user@host is a prompt, and so is root@box7 here.
Meet at 7 at the gate (5 minutes from exit 3).
The point lies at -23.5505, -46.6333 on the map.
The score was 3-2 after 90 minutes, 4-4 in all.
Row 00000000000000000000001 is empty, 1 2 3 4 5 6 are not.
1. First of all. 2. Then this. 3. At last that.
A1 B2 C3 and x86_64 with 16GB, 3.5GHz.
In 1999 12 teams ran, in 2005 40, in 2010 100.
The id 7f3e-22ab-9c01 and the id 55-1029-3 belong to one kit.
Numbers 10 20 30 40 and 1,000,000 are round.
It took 1000000 steps, 123456789 bytes and 3e10 flops.
Runner 4521 (M35) came in at 03:12:44, place 87/1200.
"""
